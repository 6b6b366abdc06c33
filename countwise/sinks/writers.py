"""Writers: report lines, train/test split sets, clean/quarantine tables and a
keyed upsert table.

Everything is written by the executors in parallel; nothing is collected to
the Spark driver. Paths are taken as given (local folders, HDFS, object
stores) and written with Spark's committers, so a failed task is retried
without leaving partial output behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.lookup import pick_per_key
from countwise.sinks.commits import committed, numbered_folders, write_committed


def write_report(lines: DataFrame, path: str, order: str | None = None) -> None:
    """Write a ``line`` column as plain text. With ``order``, the lines are
    range-sorted first, so the part files read back in order by name."""
    out = lines.orderBy(order) if order else lines
    out.select("line").write.mode("overwrite").text(path)


def write_tsv_sets(df: DataFrame, path: str, columns: Sequence[str], partition_cols: Sequence[str],
                   sort_cols: Sequence[str] = ("user_id", "movie_id")) -> None:
    """Write tab-separated ``columns`` without a header into one folder per value
    of ``partition_cols`` (for example ``fold=3/split=test``), each set sorted
    numerically by ``sort_cols``.

    The rows are range-partitioned on the folder columns and the sort columns
    together, so a large set is written by many tasks at once, and its part
    files, read in name order, are in sorted order."""
    order = [*partition_cols, *sort_cols]
    out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    (out.select(*columns, *partition_cols).write.mode("overwrite").partitionBy(*partition_cols)
        .option("sep", "\t").option("header", "false").option("nullValue", "").csv(path))


def write_quarantine(clean: DataFrame, quarantined: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with their ``reason``) as two
    Parquet tables."""
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


# --- keyed upserts ------------------------------------------------------------

def read_upsert_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version of an upsert table, or None if there is none."""
    versions = committed(spark, path, "version")
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")


def upsert_latest(
    spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge ``batch`` into the upsert table at ``path``: per key, the row with
    the largest ``order`` wins, whether it was already in the table or is new.

    Each merge writes a new version folder and becomes visible only once that is
    marked as finished, so a stopped merge leaves the previous version in force
    and can simply be run again, into another folder; merging the same batch twice changes
    nothing because the winner per key is the same.
    """
    current = read_upsert_table(spark, path)
    merged_input = batch if current is None else current.unionByName(batch.select(*current.columns))
    values = [c for c in merged_input.columns if c not in keys]
    merged = pick_per_key(merged_input, list(keys), order, values, latest=True).select(*merged_input.columns)
    next_version = max(numbered_folders(spark, path, "version"), default=-1) + 1
    target = f"{path.rstrip('/')}/version={next_version}"
    write_committed(merged, target)
    return spark.read.parquet(target)
