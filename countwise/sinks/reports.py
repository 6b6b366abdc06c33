"""Render job results as console-style report lines.

Formats (values as Spark casts them to text; NULL prints as ``null``):

* ``(key,value)`` with no space, the way a Scala pair prints;
* ``key:value``;
* a heading line followed by ``(key,value)`` lines;
* one sentence for the wettest day and one for the most connected hero.

Ordered reports carry ``line_no``; it comes from a distributed sort
(``sorted_position``), so no task or Spark driver ever holds a whole report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.operators.positions import sorted_position

# The heading the reduce-by-key demo prints before its pairs.
REDUCED_BY_KEY_HEADING = "Reduced by key"


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def pair_text(key: str | Column, value: str | Column) -> Column:
    """``(key,value)``."""
    return F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")"))


def colon_text(key: str | Column, value: str | Column) -> Column:
    """``key:value``."""
    return F.concat(_text(key), F.lit(":"), _text(value))


def numbered_lines(df: DataFrame, line: Column, order: Sequence[Column], header: Sequence[str] = ()) -> DataFrame:
    """``(line_no, line)``: optional ``header`` lines first, then one line per row
    of ``df`` in ``order`` (a total order)."""
    body = sorted_position(df.withColumn("line", line), order, "line_no", start=len(header))
    body = body.select("line_no", "line")
    if not header:
        return body.orderBy("line_no")
    spark = df.sparkSession
    head = spark.createDataFrame([(i, h) for i, h in enumerate(header)], "line_no bigint, line string")
    return head.unionByName(body).orderBy("line_no")


def wettest_day_sentence(wettest: DataFrame) -> DataFrame:
    """One line: day, month name, year, station and raw precipitation."""
    line = F.format_string(
        "Day %s of the month %s on the year %s in the station %s, highest precipitation of %s was recorded",
        F.col("day"), F.col("month_name"), F.col("year"), F.col("station_id"), F.col("precipitation").cast("string"),
    )
    return wettest.select(line.alias("line"))


def most_connected_sentence(best: DataFrame) -> DataFrame:
    """One line: the hero's name and its co-appearance count."""
    line = F.format_string(
        "%s is the most popular superhero with %s co-appearances.", _text("name"), F.col("degree").cast("string")
    )
    return best.select(line.alias("line"))
