"""Prepare a document collection for training, stage by stage.

Each stage works on what the one before kept and is written as Parquet before the next one
reads it, so a failed run can go on from the last finished stage. Verdicts are joined back
by a key of doc_id and content, so rows without an id, or with the same one, are judged each
for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import decontamination, mixing, near_duplicates, perplexity_rules, personal_data
from countwise.llm.repeats import unused_name
from countwise.session import scratch_path
from countwise.sources.tables import read_table


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a fingerprint of what a verdict can depend on (id, text and language), and
    the name of its column."""
    key = unused_name(docs, "_key")
    parts = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "lang"))
    return docs.withColumn(key, F.xxhash64("doc_id", *parts)), key


def reject_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are very short, repeat themselves or don't read like their language.
    A null text is a short one; rows without an id or a language are judged like others."""
    keyed, key = _with_keys(docs)
    good = perplexity_rules.apply_quality_rules(keyed, key).where("kept")
    return keyed.join(good.select(key), key, "left_semi").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; no id is
    smaller than any. Texts without words are no duplicates of each other, but of rows that are
    equal in id, text and language one stays."""
    keyed, key = _with_keys(docs)
    groups = near_duplicates.group_near_duplicates(keyed, key).select(key, "component_id")
    first = F.min(F.struct("doc_id", key))
    kept = (
        keyed.select(key, "doc_id").join(groups.distinct(), key)
        .groupBy("component_id").agg(first.alias("first"))
        .select(f"first.{key}")
    )
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table. Null texts and null items match
    nothing."""
    keyed, key = _with_keys(docs)
    found = decontamination.find_contaminated(keyed, read_table(spark, sf_dir, "benchmark"), key)
    return keyed.join(found.select(key), key, "left_anti").select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count characters anew; null texts stay null."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their share; `copy` counts from 1 (`_copy`,
    if there is a column of that name). Null is a source of its own; texts without words may go."""
    mixed = mixing.mix_sources(docs, keep_rows=True).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("number")
    return mixed.select("row", copies).select("row.*", F.col("number").alias(unused_name(docs, "copy")))


STAGES = [
    ("quality rules", reject_by_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_private_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Stages are kept in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{k + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
