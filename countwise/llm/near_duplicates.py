"""Group near-duplicate documents with b-bit MinHash.

Each document's set of 5-word shingles gets 448 minimum hashes. They meet in 64 bands of
seven, which bring two sets of similarity 0.75 together in at least one band except once in
about 10,000 pairs, and rarely two that only share a passage. Four bits of each of the first
128 minima stay in the packed signature; counting equal bits and correcting for those equal
by chance estimates the similarity of a candidate pair, and pairs far from similar are
dropped there. The others are confirmed on full sets.

Groups are never expanded into all pairs. Documents with equal sets become one class.
Within a band, classes are first compared with one leader, the class that shares most
bands, and what that links is joined into components. Classes of bands that still hold
several components then meet over their rarest shingles: two sets can only be similar
enough if they share one of a few that the fewest classes have. Thousands of copies that
each have enough words of their own never meet there, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm import repeats
from countwise.llm import text_arrays as ta
from countwise.operators.graph import connected_components
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 64, 7
BITS, PACKED = 4, 128
ESTIMATE_MARGIN = 0.25  # six standard errors of the estimate
LEVEL = 1.05  # set sizes within this ratio meet at one level

_HASHES = BANDS * BAND_ROWS
_PER_LONG = 64 // BITS
_FACTORS = ta.mix(np.arange(1, _HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted within it, and their ranges. A text of
    fewer than five words is one shingle; one without words has none."""
    start, end, ranges = ta.words(data, bounds)
    prefix = ta.prefix_hash(ta.word_hashes(data, start, end, fold_case=True))
    owner = ta.owners(ranges)
    first, stop = np.arange(len(start)), ranges[owner + 1]
    used = (first + SHINGLE_WORDS <= stop) | (first == ranges[owner])
    owner, first, stop = owner[used], first[used], stop[used]
    names = ta.range_hash(prefix, first, np.minimum(first + SHINGLE_WORDS, stop))
    order = np.lexsort((names, owner))
    owner, names = owner[order], names[order]
    head = ta.run_starts(owner, names)
    return names[head], np.searchsorted(owner[head], np.arange(len(bounds)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in ta.slices(batches):
        names, ranges = shingle_sets(data, bounds)
        n = np.diff(ranges)
        full = np.flatnonzero(n)
        at = ranges[:-1][full]
        minima = np.zeros((batch.num_rows, _HASHES), np.uint32)
        short = (names >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(_FACTORS):
            if len(full):
                minima[full, k] = np.minimum.reduceat(short * factor, at)
        bands = np.full((batch.num_rows, BANDS), np.uint64(0))
        for k in range(BAND_ROWS):
            bands = ta.mix(bands + minima[:, k::BAND_ROWS].astype(np.uint64) + np.uint64(k + 1))
        bands = ta.mix(bands + np.arange(BANDS, dtype=np.uint64))
        low = (minima[:, :PACKED] & np.uint32((1 << BITS) - 1)).astype(np.uint64)
        packed = np.zeros((batch.num_rows, PACKED // _PER_LONG), np.uint64)
        for k in range(_PER_LONG):
            packed |= low[:, k::_PER_LONG] << np.uint64(k * BITS)
        total = np.append(np.uint64(0), np.cumsum(ta.mix(names)))
        same = ta.mix(total[ranges[1:]] - total[ranges[:-1]] + n.astype(np.uint64))

        def lists(values: np.ndarray) -> pa.Array:
            flat = pa.array(values.view(np.int64).ravel())
            return pa.FixedSizeListArray.from_arrays(flat, values.shape[1]).cast(pa.list_(pa.int64()))

        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(n), pa.array(same.view(np.int64)),
             lists(bands), lists(packed)],
            names=["doc", "part", "n", "class", "bands", "packed"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in ta.slices(batches):
        names, ranges = shingle_sets(data, bounds)
        column = pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(names.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("class")), column], names=["class", "shingles"]
        )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed signatures: the share of equal minima, less those whose
    low bits agree by chance."""
    ones = sum(1 << (BITS * k) for k in range(_PER_LONG))
    differ = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    def unequal(x: Column) -> Column:
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(ones))).cast("int")

    equal = 1 - F.aggregate(differ, F.lit(0), lambda total, x: total + unequal(x)) / PACKED
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The (src, dst) pairs of classes whose full shingle sets are similar enough."""
    side = classes.select(F.col("class").alias("src"), F.col("packed").alias("p"), F.col("n").alias("np"))
    other = classes.select(F.col("class").alias("dst"), F.col("packed").alias("q"), F.col("n").alias("nq"))
    likely = (
        pairs.join(side, "src").join(other, "dst")
        .where(100 * F.least("np", "nq") >= SIMILAR_PERCENT * F.greatest("np", "nq"))
        .where(estimated_similarity(F.col("p"), F.col("q")) >= SIMILAR_PERCENT / 100 - ESTIMATE_MARGIN)
        .select("src", "dst")
    )
    both = likely.join(sets.select(F.col("class").alias("src"), F.col("shingles").alias("a")), "src").join(
        sets.select(F.col("class").alias("dst"), F.col("shingles").alias("b")), "dst"
    )
    shared = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - shared
    return both.where(100 * shared >= SIMILAR_PERCENT * union).select("src", "dst")


def _rare_shingles(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """For each class the shingles that other components have too, rarest first, as far as a
    similar set could make do without those before: `rank` counts all rarer shingles."""
    entries = sets.join(classes, "class").select("class", "label", "members", "n", F.explode("shingles").alias("shingle"))
    across = (
        entries.groupBy("shingle")
        .agg(F.count("*").alias("often"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").select("shingle", "often")
    )
    own = F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("own")
    ranked = entries.join(across, "shingle").groupBy("class", "label", "members", "n").agg(own)
    before = F.col("n") - F.size("own")
    used = F.floor(F.col("n") * (100 - SIMILAR_PERCENT) / 100) + 1 - before
    return (
        ranked.withColumn("before", before).where(used > 0)
        .select("class", "label", "members", "n", "before", F.posexplode(F.slice("own", 1, used.cast("int"))).alias("at", "entry"))
        .select("class", "label", "members", "n", "entry.shingle", (F.col("before") + F.col("at")).alias("rank"))
    )


def _level(n: Column) -> Column:
    return F.floor(F.log(n) / math.log(LEVEL)).cast("int")


def _pairs_across(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes of different components, among them all that are similar enough.

    Two such sets have s / (100 + s) of their sizes together in common, with s percent of their
    union. Whatever the order of shingles, the first that both have leaves that many to come
    in each. The smaller set of a pair meets the larger ones at the level of its own size."""
    rare = _rare_shingles(classes, sets).checkpoint()
    largest = rare.groupBy("shingle").agg(F.max(F.struct("members", "label")).alias("most"))
    rare = rare.join(largest, "shingle").withColumn("main", F.col("label") == F.col("most.label"))
    left = F.col("n") - F.col("rank")
    share = SIMILAR_PERCENT / (100 + SIMILAR_PERCENT)
    # The largest component that has a shingle only meets the others there, not itself.
    parts = F.when(F.col("main"), F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
    small = rare.where(left >= 2 * share * F.col("n") - 1e-6).select(
        "shingle", _level(F.col("n")).alias("level"), F.explode(parts).alias("part"),
        F.col("class").alias("a"), F.col("label").alias("label_a"), F.col("n").alias("na"), left.alias("left_a"),
    )
    low = F.greatest(F.col("n") * SIMILAR_PERCENT / 100, F.lit(1))
    high = F.least(F.col("n"), left / share - F.col("n")) + 1e-6
    levels = F.explode(F.sequence(_level(low - 1e-6), _level(high))).alias("level")
    large = rare.where(high >= low).select(
        "shingle", levels, F.when(F.col("main"), 0).otherwise(1).alias("part"),
        F.col("class").alias("b"), F.col("label").alias("label_b"), F.col("n").alias("nb"), left.alias("left_b"),
    )
    needed = SIMILAR_PERCENT * (F.col("na") + F.col("nb"))
    enough = (100 + SIMILAR_PERCENT) * F.least("left_a", "left_b") >= needed
    return (
        small.join(large, ["shingle", "level", "part"])
        .where((F.col("label_a") != F.col("label_b")) & (F.col("na") <= F.col("nb")) & enough)
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Components of documents linked by a shingle similarity of 0.75 or more.

    A-Z count as a-z. Returns a row per input row: the id, n_shingles, component_id (the
    smallest id reachable over links) and kept (whether that is the row's own id). Texts
    without words, null included, are linked with nothing. Rows with equal texts are
    linked. Rows that share an id but no text are judged each by its own text. A null id counts as the smallest.
    """
    checkpoint_root(docs.sparkSession)
    keyed = repeats.keyed(docs, id_col, text_col)
    signed = keyed.mapInArrow(
        _signatures,
        "doc long, part int, n long, class long, bands array<long>, packed array<long>",
    ).checkpoint()
    first = F.min_by(F.struct("doc", "part"), F.struct("doc", "part"))
    classes = (
        signed.where("n > 0").groupBy("class")
        .agg(first.alias("at"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("packed").alias("packed"))
        .select("class", "at.doc", "at.part", "n", "bands", "packed")
        .checkpoint()
    )
    band = classes.select("class", "n", F.explode("bands").alias("band"))
    crowded = (
        band.withColumn("size", F.count("*").over(Window.partitionBy("band")))
        .where("size > 1")
        .checkpoint()
    )
    known = crowded.groupBy("class").agg(F.sum("size").alias("meets"))
    foremost = Window.partitionBy("band").orderBy(F.desc("meets"), "class")
    led = (
        crowded.join(known, "class")
        .withColumn("leader", F.first("class").over(foremost))
        .where(F.col("leader") != F.col("class"))
    )
    tested = led.select(
        F.least("leader", "class").alias("src"), F.greatest("leader", "class").alias("dst")
    ).distinct().checkpoint()
    texts = classes.join(known, "class", "left_semi").select("doc", "part", "class")
    sets = (
        keyed.join(texts, ["doc", "part"])
        .dropDuplicates(["doc", "part"])  # here, since sets are larger than texts
        .mapInArrow(_sets, "class long, shingles array<long>")
        .checkpoint()
    )
    links = _confirmed(tested, classes, sets).checkpoint()

    # Bands that still hold several components: their classes may have links across.
    nodes = crowded.select(F.col("class").alias("id")).distinct()
    label = connected_components(nodes, links).select(F.col("id").alias("class"), "label").checkpoint()
    split = (
        crowded.join(label, "class").groupBy("band")
        .agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    )
    open_ = crowded.join(split, "band", "left_semi").select("class", "n").distinct()
    members = label.groupBy("label").agg(F.count("*").alias("members"))
    across = _pairs_across(open_.join(label, "class").join(members, "label").checkpoint(), sets)
    links = links.unionByName(_confirmed(across, classes, sets)).checkpoint()

    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    label = connected_components(ends, links).select(F.col("id").alias("class"), "label")
    labelled = classes.select("class", "doc").join(label, "class", "left").select(
        "class", "doc", F.coalesce("label", "class").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("doc").alias("component"))
    members = labelled.join(smallest, "label").select("class", "component")
    grouped = signed.select("doc", "n", "class").join(members, "class", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc"))
    return grouped.select(
        F.when(F.col("doc") != repeats.NO_ID, F.col("doc")).alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(component != repeats.NO_ID, component).alias("component_id"),
        (component == F.col("doc")).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
