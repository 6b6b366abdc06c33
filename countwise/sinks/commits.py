"""Numbered folders (``version=3``, ``batch_id=7``) that count once they are finished.

A folder gets an empty ``_committed`` file after its data. Hadoop's own ``_SUCCESS``
file counts as well, but it can be switched off and is never relied on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_committed"


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def write_committed(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and mark the folder as finished."""
    df.write.mode("overwrite").parquet(path)
    fs, folder = _folder(df.sparkSession, path)
    marker = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, MARKER)
    fs.create(marker, True).close()


def numbered_folders(spark: SparkSession, root: str, name: str) -> dict[int, bool]:
    """Numbers of the folders ``<root>/<name>=<number>``, each with whether it is finished."""
    fs, folder = _folder(spark, root)
    if not fs.exists(folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = {}
    for status in fs.listStatus(folder):
        key, _, number = status.getPath().getName().partition("=")
        if key == name and number.isdigit():
            found[int(number)] = any(fs.exists(path(status.getPath(), m)) for m in (MARKER, "_SUCCESS"))
    return found


def committed(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers of the finished folders, in order."""
    return sorted(n for n, done in numbered_folders(spark, root, name).items() if done)
