"""Text jobs over document lines: word frequencies (overall and per document),
top words per document, bigrams and an inverted index.

Words follow Java's ``split("\\W+")`` (see ``countwise.functions.text``):
ASCII word runs, a leading empty word for some lines, lower-cased after
splitting. Tokenising is a built-in expression and ``explode`` feeds a partial
aggregate, so frequent words are pre-counted inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.text import lower_words
from countwise.operators.aggregates import count_by, top_k_per_group
from countwise.operators.lookup import enrich
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table


def words_of_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, keep_empty: bool = True) -> DataFrame:
    """One row per word occurrence (column ``word``), with the ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(lower_words(line_col, keep_empty)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", keep_empty: bool = True) -> DataFrame:
    """Occurrences per lower-cased word over all lines; most frequent first."""
    return count_by(words_of_lines(lines, line_col, keep_empty=keep_empty), "word").orderBy(
        F.desc("n"), F.asc("word")
    )


# DuckDB: the same split, written with its own regex functions.
WORDS_SQL = """
SELECT doc_id, line_no, lower(w) AS word
FROM (SELECT doc_id, line_no,
             unnest(CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                         THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
                         ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END) AS w
      FROM book_lines)
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word ORDER BY n DESC, word"


def word_count_per_document(book_lines: DataFrame) -> DataFrame:
    """Occurrences per (document, word)."""
    return count_by(words_of_lines(book_lines, keep=["doc_id"]), ["doc_id", "word"])


WORD_COUNT_PER_DOCUMENT_SQL = f"SELECT doc_id, word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY doc_id, word"


def top_words_per_document(book_lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty words of each document (ties by word)."""
    counts = count_by(words_of_lines(book_lines, keep=["doc_id"], keep_empty=False), ["doc_id", "word"])
    ranked = top_k_per_group(counts, "doc_id", [F.desc("n"), F.asc("word")], k)
    return ranked.select("doc_id", "rank", "word", "n")


TOP_WORDS_PER_DOCUMENT_SQL = f"""
WITH c AS (SELECT doc_id, word, count(*) AS n FROM ({WORDS_SQL}) WHERE word <> '' GROUP BY doc_id, word),
     r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, word) AS rank FROM c)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 5
"""


def document_word_weights(book_lines: DataFrame) -> DataFrame:
    """How typical each word is of a document: its count there times the logarithm of all
    documents over those that hold it (TF-IDF)."""
    checkpoint_root(book_lines.sparkSession)
    documents = book_lines.select("doc_id").distinct().count()
    counts = count_by(words_of_lines(book_lines, keep=["doc_id"], keep_empty=False), ["doc_id", "word"]).checkpoint()
    spread = count_by(counts, "word", "doc_count").checkpoint()
    weight = F.col("n") * F.log(F.lit(documents) / F.col("doc_count"))
    return enrich(counts, spread, "word", "inner").select("doc_id", "word", "n", "doc_count", weight.alias("weight"))


DOCUMENT_WORD_WEIGHTS_SQL = f"""
WITH c AS (SELECT doc_id, word, count(*) AS n FROM ({WORDS_SQL}) WHERE word <> '' GROUP BY doc_id, word),
     d AS (SELECT word, count(*) AS doc_count FROM c GROUP BY word)
SELECT doc_id, word, n, doc_count, n * ln((SELECT count(DISTINCT doc_id) FROM book_lines) / doc_count) AS weight
FROM c JOIN d USING (word)
"""


def bigram_count(book_lines: DataFrame) -> DataFrame:
    """Occurrences of adjacent non-empty word pairs within a line, ``"a b"``."""
    words = book_lines.select(lower_words("line", keep_empty=False).alias("w"))
    pairs = F.when(
        F.size("w") >= 2,
        F.transform(F.sequence(F.lit(0), F.size("w") - 2), lambda i: F.concat(F.col("w")[i], F.lit(" "), F.col("w")[i + 1])),
    )
    return count_by(words.select(F.explode(pairs).alias("bigram")), "bigram")


BIGRAM_COUNT_SQL = """
WITH l AS (SELECT list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS w FROM book_lines),
     p AS (SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS bigram FROM l WHERE len(w) >= 2)
SELECT bigram, count(*) AS n FROM p GROUP BY bigram
"""


def inverted_index(book_lines: DataFrame) -> DataFrame:
    """Per non-empty word: the ascending ids of documents containing it, their
    number, and total occurrences. Occurrences are first reduced to one row per
    (word, document), so the per-word lists are built from distinct pairs."""
    per_doc = count_by(words_of_lines(book_lines, keep=["doc_id"], keep_empty=False), ["word", "doc_id"])
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.sort_array(F.collect_list("doc_id")).alias("docs"),
        F.sum("n").alias("n"),
    )


INVERTED_INDEX_SQL = f"""
WITH c AS (SELECT word, doc_id, count(*) AS n FROM ({WORDS_SQL}) WHERE word <> '' GROUP BY word, doc_id)
SELECT word, count(*) AS doc_count, list_sort(list(doc_id)) AS docs, CAST(sum(n) AS BIGINT) AS n FROM c GROUP BY word
"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "book_lines"))


def word_count_per_document_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_per_document(read_table(spark, data_dir, "book_lines"))


def top_words_per_document_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_per_document(read_table(spark, data_dir, "book_lines"))


def bigram_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_count(read_table(spark, data_dir, "book_lines"))


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inverted_index(read_table(spark, data_dir, "book_lines"))


def document_word_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_word_weights(read_table(spark, data_dir, "book_lines"))
