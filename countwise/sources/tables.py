"""Parquet tables in one folder, one ``<name>.parquet`` per table.

Reads are lazy: Catalyst prunes the columns a job never touches and pushes its
filters into the Parquet scan, so a job pays only for what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the tables the jobs read, as stored in Parquet.
RATINGS_SCHEMA = "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint"
VIEWERS_SCHEMA = "user_id bigint, age int, gender string, occupation string, zip_code string"
MOVIES_SCHEMA = (
    "movie_id bigint, line_no bigint, title string, release_date date, "
    "video_release_date date, url string, genres array<string>"
)
FRIENDS_SCHEMA = "person_id bigint, name string, age int, num_friends int"
WEATHER_SCHEMA = (
    "station_id string, obs_date string, element string, obs_value int, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)
PURCHASES_SCHEMA = "customer_id bigint, item_id bigint, amount decimal(18,2)"
BOOK_LINES_SCHEMA = "doc_id bigint, line_no int, line string"
HERO_LINKS_SCHEMA = "hero_id bigint, co_heroes array<bigint>"
HERO_NAMES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "viewers": VIEWERS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "friends": FRIENDS_SCHEMA,
    "weather_obs": WEATHER_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "book_lines": BOOK_LINES_SCHEMA,
    "hero_links": HERO_LINKS_SCHEMA,
    "hero_names": HERO_NAMES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of files with its fixed schema.

    ``<name>.parquet`` may be one file or a folder of part files that keeps
    growing; both are matched, and each new file is read exactly once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob that matches the file itself or the part files inside the folder.
    base = table_path(data_dir, name)
    return reader.parquet(base[:-1] + "[t]")


def pairs_table(spark: SparkSession, pairs: list[tuple[str, int]], key_type: str = "string",
                value_type: str = "int") -> DataFrame:
    """A small ``(key, value)`` table from in-memory pairs, e.g. for ``sum_by_key``."""
    return spark.createDataFrame(pairs, f"key {key_type}, value {value_type}")
