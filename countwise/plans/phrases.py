"""A positional index of words, and the places where phrases occur.

The index has a row per word occurrence, numbered through its document. It is written sorted
by word and cut into files of even size, however common a word is, so a lookup reads only the
files whose range holds its words. A phrase is found by shifting each of its words back to
where the phrase would start: places that all its words agree on are occurrences. That
takes one aggregation with at most a phrase's words in a group, and no join between words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions.text import lower_words
from countwise.session import scratch_path
from countwise.sources.tables import read_table

PHRASES = ("of the", "the of the", "don't")

_BLOCK_LINES = 1 << 14
_TASK_WORDS = 1_000_000  # words that one task sorts or puts together


def word_positions(book_lines: DataFrame) -> DataFrame:
    """Every word with its place: word, doc_id, position (in the document), line_no and word_no
    (in the line), each from 1. Documents are numbered in blocks of lines, so a long one is
    spread over many tasks. Null lines have no words; lines without a document are one document."""
    lines = book_lines.select(
        "doc_id", "line_no", F.floor(F.col("line_no") / _BLOCK_LINES).alias("block"), "line",
        F.greatest(F.size(lower_words("line", keep_empty=False)), F.lit(0)).alias("n"),
    )
    blocks = lines.groupBy("doc_id", "block").agg(F.sum("n").alias("words"))
    earlier = Window.partitionBy("doc_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("doc_id").alias("_doc"), F.col("block").alias("_block"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("block").eqNullSafe(F.col("_block"))
    within = Window.partitionBy("doc_id", "block").orderBy("line_no", "line").rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        lines.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(starts, same)
        .select("doc_id", "line_no", (F.col("start") + F.col("before")).alias("before"),
                F.posexplode(lower_words("line", keep_empty=False)).alias("k", "word"))
        .select("word", "doc_id", (F.col("before") + F.col("k") + 1).alias("position"), "line_no",
                (F.col("k") + 1).alias("word_no"))
    )


def write_phrase_index(book_lines: DataFrame, path: str) -> None:
    """Write the positions of all words to the new folder `path`, for `find_phrases`. The number of
    files grows with that of words, so no task has more to sort in a larger collection."""
    order = ["word", "doc_id", "position"]
    words = book_lines.agg(F.sum(F.size(lower_words("line", keep_empty=False)))).first()[0] or 0
    files = max(book_lines.sparkSession.sparkContext.defaultParallelism, math.ceil(words / _TASK_WORDS))
    word_positions(book_lines).repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Each place where one of `phrases` stands in the indexed documents: phrase, doc_id, and
    line_no and word_no of its first word. Phrases may overlap and run over line ends. A phrase
    without words occurs nowhere."""
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    words = asked.withColumn("words", lower_words("phrase", keep_empty=False)).select(
        "phrase", F.size("words").alias("length"), F.posexplode("words").alias("k", "word")
    )
    # As literals, the words reach the scan and skip files that can't hold them.
    wanted = [r["word"] for r in words.select("word").distinct().collect()]
    places = index.where(F.col("word").isin(wanted)).join(F.broadcast(words), "word").select(
        "phrase", "length", "doc_id", (F.col("position") - F.col("k")).alias("start"), "k", "line_no", "word_no"
    )
    # Hardly any places agree, so a task keeps most of its rows: their number is bounded.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(places.count() / _TASK_WORDS))
    opening = F.col("k") == 0
    return (
        places.repartition(tasks, "doc_id", "start")
        .groupBy("phrase", "length", "doc_id", "start")
        .agg(F.count(F.lit(1)).alias("found"), F.max(F.when(opening, F.col("line_no"))).alias("line_no"),
             F.max(F.when(opening, F.col("word_no"))).alias("word_no"))
        .where("found = length")
        .select("phrase", "doc_id", "line_no", "word_no")
    )


def phrase_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents, then look up `PHRASES` in the index."""
    path = scratch_path(spark, "phrase-index")
    write_phrase_index(read_table(spark, data_dir, "book_lines"), path)
    return find_phrases(spark.read.parquet(path), PHRASES)
