"""Keep documents that read like their language and aren't made of repeats.

Spark counts the three-character sequences of every language over all documents and smooths
them by modified Kneser-Ney. A sequence counts once for each document that has it, less one:
every document is judged by what the others write, and noise can't teach the model itself.

The model stays a Spark table. Texts are packed into slices of one language, and each slice
gets the model's entries for the sequences it holds, as a sorted array of codes with their
bits. So no task holds more of the model than its own texts need.

A text has two perplexities: bits a character and bits a word. Inserted symbols make words dear,
and tables of odd words make characters dear. Both must lie in the band that their language's
quartiles set. Texts far above it (noise, markup) or far below it (one phrase over and over) are
rejected, as are very short texts and those that mostly repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import document_stats
from countwise.llm import text_arrays as ta
from countwise.operators.lookup import broadcast_if_small
from countwise.session import checkpoint_root, scratch_path
from countwise.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE = 5.0  # how far beyond its quartiles a language's band reaches, in distances between them
LEAST_SPREAD = 0.01  # that distance is at least this share of the median
ORDER, CHARACTER_BITS = 3, 21  # three code points fill the 63 bits of a code
SLICE_BYTES = 16 << 20

_PACKED = "lang string, docs array<long>, bounds array<long>, texts binary"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the texts of a language in a slice."""
    codec = pa.Codec("zstd", compression_level=9)  # texts are written twice and packed once
    for batch, data, bounds in ta.slices(batches, limit=SLICE_BYTES):
        lang = batch.column(batch.schema.get_field_index("lang")).dictionary_encode()
        code = lang.indices.to_numpy(zero_copy_only=False)
        size = np.diff(bounds)
        for c in np.unique(code):
            mine = code == c
            texts = codec.compress(data[np.repeat(mine, size)].tobytes(), asbytes=True)
            ends = np.append(0, np.cumsum(size[mine]))
            docs = batch.column(0).filter(pa.array(mine))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.dictionary[int(c)].as_py()]), pa.ListArray.from_arrays([0, len(docs)], docs), pa.array([ends]), pa.array([texts])],
                names=["lang", "docs", "bounds", "texts"],
            )


def _unpack(batch: pa.RecordBatch, row: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, bytes and bounds of a slice's documents, in pieces that are cheap to work on."""
    docs, bounds, texts = (batch.column(name)[row] for name in ("docs", "bounds", "texts"))
    docs, bounds = docs.values, bounds.values.to_numpy()
    data = pa.decompress(texts.as_buffer(), int(bounds[-1]), codec="zstd") if bounds[-1] else b""
    data, low = np.frombuffer(data, np.uint8), 0
    while low < len(docs):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + ta.SLICE_BYTES, "right")) - 1)
        yield docs[low:high], data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def sequences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all character sequences inside documents, and each document's range of them."""
    lead = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    bounds = np.append(0, np.cumsum(lead))[bounds]
    code = np.zeros(max(0, len(points) - ORDER + 1), np.int64)
    for k in range(ORDER):
        code = code << CHARACTER_BITS | points[k : k + len(code)]
    n = np.maximum(np.diff(bounds) - ORDER + 1, 0)
    ranges = np.append(0, np.cumsum(n))
    return code[np.arange(ranges[-1]) + np.repeat(bounds[:-1] - ranges[:-1], n)], ranges


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct sequences of each slice, with how many of its documents have them."""
    for batch in batches:
        for row in range(batch.num_rows):
            found = []
            for _, data, bounds in _unpack(batch, row):
                code, ranges = sequences(data, bounds)
                known = np.unique(code)
                pairs = np.unique(ta.owners(ranges) * len(known) + np.searchsorted(known, code))
                found.append(known[pairs % max(len(known), 1)])
            known, n = np.unique(np.concatenate(found), return_counts=True)
            block = np.full(len(known), batch.column(batch.schema.get_field_index("block"))[row].as_py())
            lang = pa.array([batch.column(0)[row].as_py()] * len(known), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), lang, pa.array(known), pa.array(n)], names=["block", "lang", "code", "n"]
            )


def _taken(n: Column) -> Column:
    """The discount of a count; columns d1 to d3 hold those of counts 1, 2 and above."""
    return F.when(n == 0, 0.0).when(n == 1, F.col("d1")).when(n == 2, F.col("d2")).otherwise(F.col("d3"))


def _discounts(level: DataFrame) -> DataFrame:
    """Each language's discounts, from how many sequences count 1, 2, 3 and 4."""
    few = level.groupBy("lang").agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)))
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def off(k: int) -> Column:
        exact = k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}"))
        return F.least(F.greatest(F.coalesce(exact, F.lit(0.5 * k)), F.lit(0.1)), F.lit(0.9 * k)).alias(f"d{k}")

    return few.select("lang", off(1), off(2), off(3))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """P(last character | those before), from columns lang, code and n.

    Modified Kneser-Ney: what is taken off the counts after a context is spread as the
    next shorter sequences say, which count in how many sequences they stand. A context that was
    never seen leaves it all to them, and single characters fall back on equal chances. Codes
    with n = 0 get their probability too. Returns lang, code and p."""
    step = 1 << (CHARACTER_BITS * (order - 1))
    if order > 1:
        shorter = counts.groupBy("lang", F.col("code").bitwiseAND(F.lit(step - 1)).alias("code"))
        lower = kneser_ney(shorter.agg(F.count_if(F.col("n") > 0).alias("n")), order - 1)
    else:
        sizes = counts.groupBy("lang").agg((1 / F.count("*")).alias("p"))
        lower = counts.join(broadcast_if_small(sizes), "lang").select("lang", F.lit(0).cast("long").alias("code"), "p").distinct()
    known = counts.join(broadcast_if_small(_discounts(counts)), "lang").select(
        "lang", "code", "n", _taken(F.col("n")).alias("taken"),
        F.shiftright("code", CHARACTER_BITS).alias("context"), F.col("code").bitwiseAND(F.lit(step - 1)).alias("rest"),
    )
    contexts = known.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("taken").alias("spread"))
    lower = lower.select("lang", F.col("code").alias("rest"), F.col("p").alias("q"))
    seen = (F.col("n") - F.col("taken") + F.col("spread") * F.col("q")) / F.col("total")
    p = F.when(F.col("total") > 0, seen).otherwise(F.col("q"))
    return known.join(contexts, ["lang", "context"]).join(lower, ["lang", "rest"]).select("lang", "code", p.alias("p"))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Form counts and both perplexities of each document of a slice."""
    for batch in batches:
        for row in range(batch.num_rows):
            model = batch.column(batch.schema.get_field_index("model"))[row].values
            codes, bits = (model.field(k).to_numpy() if model else np.zeros(0) for k in (0, 1))
            order = np.argsort(codes)
            codes, bits = codes[order], bits[order].astype(np.float64)
            for doc, data, bounds in _unpack(batch, row):
                code, ranges = sequences(data, bounds)
                total = np.diff(np.append(0, np.cumsum(bits[np.searchsorted(codes, code)]))[ranges])
                stats = document_stats.text_counts(data, bounds)
                n, words = np.diff(ranges), stats["n_words"]
                none = (n == 0) | (words == 0)
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array([batch.column(0)[row].as_py()] * len(doc), pa.string()),
                     pa.array(total / np.maximum(n, 1), mask=none), pa.array(total / np.maximum(words, 1), mask=none),
                     *(pa.array(stats[k].astype(np.int64)) for k in _COUNTS)],
                    names=["doc", "lang", "bits", "word_bits", *_COUNTS],
                )


def _band(name: str) -> Column:
    """A language's lowest and highest accepted value."""
    q = F.percentile_approx(name, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000)
    reach = FENCE * F.greatest(q[2] - q[0], LEAST_SPREAD * q[1])
    return F.struct((q[0] - reach).alias("low"), (q[2] + reach).alias("high")).alias(f"{name}_band")


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Judge every document by its form and by its perplexity.

    Returns a row per input row: the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, bits and word_bits (log2 perplexity per character and per word; null for
    texts under three characters or without words), base_failed and kept. `base_failed` holds
    for texts of fewer than 50 words, null and blank ones included, and where repeats make up
    over half of the words. `kept` needs `base_failed` to be false and both perplexities to be
    inside the bands of the document's language; copies count once there. A null language is one
    of its own. Rows that share an id are judged each by its own text. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    packed = (
        docs.select(
            F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
            F.col(text_col).alias("text"),
        )
        .mapInArrow(_pack, _PACKED).checkpoint()
        .withColumn("block", F.monotonically_increasing_id())
    )
    path = scratch_path(spark, "held-sequences")  # far smaller as Parquet than as a checkpoint
    packed.mapInArrow(_held, "block long, lang string, code long, n long").write.parquet(path)
    held = spark.read.parquet(path)
    counts = held.groupBy("lang", "code").agg((F.sum("n") - 1).alias("n")).checkpoint()
    model = kneser_ney(counts).select("lang", "code", (-F.log2("p")).cast("float").alias("bits"))
    needed = (
        held.join(model, ["lang", "code"]).groupBy("block")
        .agg(F.collect_list(F.struct("code", "bits")).alias("model"))
    )
    judged = packed.join(needed, "block", "left").select("lang", "docs", "bounds", "texts", "model").mapInArrow(
        _judge, "doc long, lang string, bits double, word_bits double, " + ", ".join(f"{k} long" for k in _COUNTS)
    ).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    usual = judged.where(~failed).select("lang", "bits", "word_bits").distinct()
    bands = broadcast_if_small(usual.groupBy("lang").agg(_band("bits"), _band("word_bits")))
    inside = F.lit(True)
    for name in ("bits", "word_bits"):
        inside &= F.col(name).between(F.col(f"{name}_band.low"), F.col(f"{name}_band.high"))
    return judged.join(bands, "lang", "left").select(
        F.col("doc").alias(id_col), *_COUNTS, "bits", "word_bits", failed.alias("base_failed"),
        (~failed & F.coalesce(inside, F.lit(True))).alias("kept"),
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts and verdict for each document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
