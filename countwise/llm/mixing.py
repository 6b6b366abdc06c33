"""Mix sources to target weights by Pareto order sampling.

Sources share a budget of words by weight, up to a largest number of copies of each
source. Within a source, long documents are worth more than short ones, which are often
fragments: a document's expected number of copies is proportional to its level, the binary
digits of its word count, up to that same largest number. One that should appear 1.4 times
gets one whole copy for certain, and the other 0.4 is its inclusion probability in a
sample: documents are ranked by their random odds divided by their odds of being included,
and taken in that order until the source has its words. So the sample's size is fixed, while
probabilities differ from document to document.

Running totals are kept for narrow slices of the ranking, none of which is expected to hold
over one in 16,384 documents of a source. Only the slice with the cut is put in order, however
large a source is. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.operators.lookup import enrich
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5  # of all words
MOST_COPIES = 2.0
SEED = 17

_WORD = r"[^\x20\x09-\x0D]++"
_SLICES_PER_UNIT = 1 << 12  # of the logarithm of a rank


def n_words(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget: float, most: float
) -> DataFrame:
    """Share `budget` times all words among sources: columns name, words, target.

    Weights repeat over the sources in code point order, null last. Targets rise in
    proportion to weight; a source stops at `most` times its words and the others
    share the rest."""
    by_name = Window.orderBy(F.col("name").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    full = Window.orderBy("fills_at", F.col("name").asc_nulls_last())
    before, everyone = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # `level` is what a unit of weight gets if all sources before this one are full.
    shares = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", most * F.col("words"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", budget * F.sum("words").over(everyone))
        .withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("heavy", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("all_weight", F.sum("weight").over(everyone))
        .withColumn("level", (F.col("total") - F.col("capped")) / (F.col("all_weight") - F.col("heavy")))
        .withColumn("open", F.when(F.col("fills_at") > F.col("level"), F.col("level")))
        .withColumn("level", F.first("open", ignorenulls=True).over(
            full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return shares.select("name", "words", target.alias("target"))


def expected_copies(spread: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Expected copies of a document of each level: `targets` has the words that each source
    (known, source) should give, `spread` its words by level.

    Copies rise in proportion to the level; the highest levels stop at `most` and the others
    make up for it."""
    down = Window.partitionBy("known", "source").orderBy(F.col("level").desc())
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    below = down.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # `unit` is what a level of 1 gets if all levels above this one have the most copies.
    full = most * F.coalesce(F.sum("words").over(above), F.lit(0))
    unit = F.try_divide(F.col("target") - full, F.sum(F.col("words") * F.col("level")).over(below))
    copies = F.least(F.lit(most), F.coalesce(F.col("unit") * F.col("level"), F.lit(most)))
    return (
        spread.join(targets, ["known", "source"])
        .withColumn("unit", unit)
        .withColumn("unit", F.when(F.col("unit") * F.col("level") <= most, F.col("unit")))
        .withColumn("unit", F.first("unit", ignorenulls=True).over(everything))
        # Rounded, so that a whole number of copies leaves nothing to the sample.
        .withColumn("expected", F.when(F.col("target") > 0, F.round(copies, 9)).otherwise(0.0))
        .drop("unit")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    most: float = MOST_COPIES,
    seed: int = SEED,
    keep_rows: bool = False,
) -> DataFrame:
    """How often each document goes into the mix.

    Returns a row per input row: the id, size (words), source_size, target (words, of
    its source), expected (copies), copies and taken (copies times size); with `keep_rows` also
    row, a struct of all input columns. Null is a source of its own. A null or blank text has
    size 0 and takes nothing from the target. Equal rows share a random number and may both be
    taken. Runs with the same seed and rows agree.
    """
    checkpoint_root(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.hash(text_col))
    whole_row = [F.struct("*").alias("row")] if keep_rows else []
    # Join keys can't be null: a source is known by a flag and its name.
    sized = docs.select(
        *whole_row,
        F.col(id_col).alias("doc"),
        F.col(source_col).isNotNull().alias("known"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        n_words(F.col(text_col)).alias("size"),
        ((F.shiftrightunsigned(draw, 12) + 0.5) / 2.0**52).alias("u"),
    ).withColumn("level", F.length(F.bin("size")))
    # Texts are read once for all sums and once for the result.
    numbers = sized.select("known", "source", "level", "size", "u").checkpoint()

    spread = numbers.groupBy("known", "source", "level").agg(F.sum("size").alias("words")).checkpoint()
    name = F.when(F.col("known"), F.col("source")).alias("name")
    totals = spread.groupBy("known", "source").agg(F.sum("words").alias("words"))
    targets = source_targets(totals.select(name, "words"), weights, budget, most).select(
        F.col("name").isNotNull().alias("known"), F.coalesce("name", F.lit("")).alias("source"),
        F.col("words").alias("source_size"), "target",
    )
    levels = (
        expected_copies(spread, targets, most)
        .withColumn("whole", F.floor("expected"))
        .withColumn("part", F.col("expected") - F.col("whole"))
        .checkpoint()
    )
    wanted = levels.groupBy("known", "source").agg(F.sum(F.col("part") * F.col("words")).alias("wanted"))

    odds = (F.col("u") / (1 - F.col("u"))) / (F.col("part") / (1 - F.col("part")))
    rank = F.when(F.col("part") > 0, odds)
    slice_ = F.floor(F.log("rank") * _SLICES_PER_UNIT)
    # The slice in which a source reaches its words, and what it has before it.
    up_to = Window.partitionBy("known", "source").orderBy("slice")
    reached = (
        enrich(numbers, levels.select("known", "source", "level", "part"), ["known", "source", "level"])
        .where("part > 0").withColumn("rank", rank)
        .groupBy("known", "source", slice_.alias("slice")).agg(F.sum("size").alias("words"))
        .withColumn("sum", F.sum("words").over(up_to))
        .join(wanted, ["known", "source"])
        # Sums of fractions may end a little above the words there are.
        .where(F.col("sum") >= F.col("wanted") - 0.001)
        .groupBy("known", "source", "wanted")
        .agg(F.min("slice").alias("cut"), F.min(F.col("sum") - F.col("words")).alias("before"))
    )
    plan = levels.drop("words").join(reached, ["known", "source"], "left")
    rows = enrich(sized, plan, ["known", "source", "level"]).withColumn("rank", rank).withColumn("slice", slice_)
    at_cut = F.coalesce(F.col("slice") == F.col("cut"), F.lit(False))
    # Within the slice, a document is taken if more than half of it fits.
    order = Window.partitionBy("known", "source").orderBy("rank", "doc", "size")
    fits = F.col("before") + F.sum("size").over(order) - F.col("size") / 2 <= F.col("wanted")
    cut = rows.where(at_cut).withColumn("extra", fits)
    rest = rows.where(~at_cut).withColumn("extra", F.coalesce(F.col("slice") < F.col("cut"), F.lit(False)))
    copies = F.col("whole") + F.col("extra").cast("long")
    return cut.unionByName(rest).select(
        F.col("doc").alias(id_col), "size", "source_size", "target", "expected", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"), *(["row"] if keep_rows else []),
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
