"""Keep one of all documents with the same text, against an index that lasts.

The index is a table of text digests, one row for each, bucketed and sorted by digest.
Documents that arrive later are reduced to their digests, joined against the index bucket
by bucket without moving it, and only digests it lacks are appended. Texts never leave the
tasks that read them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from countwise.session import checkpoint_root, scratch_path
from countwise.sources.tables import read_table

HOT_SHARE = 1000  # digests with over 1/1000 of all rows are joined by broadcast: under 1000 of them


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of texts in UTF-8, A-Z counted as a-z; null counts as empty."""
    folded = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in folded], pa.string())


class DigestIndex:
    """Digests of all texts seen so far, with the id of the document that stays.

    `path` is a folder that all executors share. A new index gets `buckets` buckets (by
    default as many as the session has shuffle partitions); an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, layout = spark, f"{path.rstrip('/')}/layout"
        try:
            self.buckets = spark.read.schema("buckets int").json(layout).first()["buckets"]
        except AnalysisException:  # there is no index yet
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.json(layout)
        self.table = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION :place", args={"place": f"{path.rstrip('/')}/digests"},
        )

    def rows(self) -> DataFrame:
        """Columns digest and keep_id, one row per digest."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks, each with its largest id.

        Adding the same rows again changes nothing, so a run that stopped can be repeated."""
        batch = digests.groupBy("digest").agg(F.max("id").alias("keep_id")).repartition(self.buckets, "digest")
        fresh = batch.join(self.rows().hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id").write.insertInto(self.table)


def mark_exact_copies(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", parts: int = 2
) -> DataFrame:
    """Say for each document which one of its text stays.

    A text that `index` knows keeps the document named there; of texts that are new to it the
    largest id stays. The documents enter the index in `parts` parts, largest ids first, so
    a run that stopped has less to repeat. Returns a row per input row: the id, keep_id,
    group_size (rows of `docs` with that text), kept and text_sha256. A null text counts as
    empty, and a null id as smaller than any. Rows that share both id and text are one
    document and get the same verdict. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select(
        F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest")
    ).checkpoint()
    cuts = digests.approxQuantile("id", [k / parts for k in range(1, parts)], 0.01) if parts > 1 else []
    above = F.lit(True)
    for cut in sorted(set(cuts), reverse=True):
        index.add(digests.where(above & (F.col("id") >= cut)))
        above = F.col("id") < cut
    index.add(digests.where(above | F.col("id").isNull()))

    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = sizes.join(index.rows().hint("merge"), "digest").checkpoint()
    hot = groups.where(F.col("group_size") > digests.count() / HOT_SHARE)
    often = digests.join(F.broadcast(hot), "digest")
    rest = digests.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(
        groups.join(F.broadcast(hot.select("digest")), "digest", "left_anti"), "digest"
    )
    return often.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each text, found with a new index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return mark_exact_copies(read_table(spark, data_dir, "documents"), index)
