"""Stations against their own past: unusual days, and years in which their level shifts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions.dates import strict_yyyymmdd
from countwise.plans.weather import STRICT_DATE_SQL
from countwise.sources.tables import read_table

TRAILING_DAYS, LEAST_DAYS = 30, 5
UNUSUAL_DEGREES = 10
SHIFT_PENALTY = 1.0
EQUAL_COST = 1e-9


def _highs(weather: DataFrame) -> DataFrame:
    """Maximum temperatures with a real date, in tenths of a degree."""
    highs = weather.where((F.col("element") == "TMAX") & F.col("obs_value").isNotNull())
    dated = highs.select("station_id", strict_yyyymmdd("obs_date").alias("obs_date"), "obs_value")
    return dated.where(F.col("obs_date").isNotNull())


def weather_rolling_anomalies(weather: DataFrame) -> DataFrame:
    """Each station's days with the mean of the 30 calendar dates before, and whether the day is
    more than 10 degrees off. Fewer than 5 earlier values give no mean.

    Observations are reduced to one value a day first, so a station has no more rows than
    days. Sums stay whole tenths, so rounding never decides what is unusual."""
    days = _highs(weather).groupBy("station_id", "obs_date").agg(F.max("obs_value").cast("long").alias("high"))
    before = Window.partitionBy("station_id").orderBy(F.unix_date("obs_date")).rangeBetween(-TRAILING_DAYS, -1)
    total, n = F.sum("high").over(before), F.count("high").over(before)
    compared = days.withColumns({"total": total, "n": n})
    enough = F.col("n") >= LEAST_DAYS
    apart = F.abs(F.col("n") * F.col("high") - F.col("total"))
    return compared.select(
        "station_id", "obs_date", (F.col("high") / 10).alias("tmax_c"), F.col("n").cast("int").alias("n_days"),
        F.when(enough, F.col("total") / (10 * F.col("n"))).alias("mean_c"),
        (enough & (apart > 10 * UNUSUAL_DEGREES * F.col("n"))).alias("unusual"),
    )


WEATHER_ROLLING_ANOMALIES_SQL = f"""
WITH v AS (SELECT station_id, {STRICT_DATE_SQL} AS d, obs_value FROM weather_obs
           WHERE element = 'TMAX' AND obs_value IS NOT NULL),
     day AS (SELECT station_id, d, CAST(max(obs_value) AS BIGINT) AS high FROM v WHERE d IS NOT NULL GROUP BY ALL),
     w AS (SELECT a.station_id, a.d, a.high, count(b.high) AS n, coalesce(sum(b.high), 0) AS total
           FROM day a LEFT JOIN day b ON a.station_id = b.station_id AND b.d BETWEEN a.d - 30 AND a.d - 1 GROUP BY ALL)
SELECT station_id, d AS obs_date, high / 10 AS tmax_c, CAST(n AS INTEGER) AS n_days,
       CASE WHEN n >= 5 THEN total / (10 * n) END AS mean_c, n >= 5 AND abs(n * high - total) > 100 * n AS unusual
FROM w
"""


def cut_into_periods(levels: Sequence[float], penalty: float) -> list[int]:
    """Where to cut ``levels`` so that squared distances from each period's mean, plus
    ``penalty`` for each cut, are smallest. Of equal costs fewer cuts win, then earlier ones."""
    sums, squares = [0.0, *accumulate(levels)], [0.0, *accumulate(x * x for x in levels)]
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    for end in range(1, len(levels) + 1):
        found: tuple[float, list[int]] | None = None
        for start in range(end):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = best[start][0] + penalty + spread, best[start][1] + [start] * (start > 0)
            if found is None or cost < found[0] - EQUAL_COST or (
                cost <= found[0] + EQUAL_COST and (len(cuts), cuts) < (len(found[1]), found[1])
            ):
                found = cost, cuts
        best.append(found)
    return best[-1][1]


def station_shift_years(weather: DataFrame, penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Years in which a station's mean maximum temperature moves to a new level, with the mean
    of the yearly levels in the periods before and after.

    Spark reduces each station to one row a year; a station's few years are then cut in one
    task."""
    years = _highs(weather).groupBy("station_id", F.year("obs_date").alias("year")).agg(
        (F.sum("obs_value") / (10 * F.count("obs_value"))).alias("level")
    )

    def shifts(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("year")
        year, level = station["year"].tolist(), station["level"].tolist()
        # Temperatures count from the station's first, so that squares stay small.
        cuts = cut_into_periods([x - level[0] for x in level], penalty)
        edges = [0, *cuts, len(level)]
        means = [sum(level[a:b]) / (b - a) for a, b in zip(edges, edges[1:], strict=False)]
        rows = [(station["station_id"].iloc[0], year[c], means[k], means[k + 1]) for k, c in enumerate(cuts)]
        return pd.DataFrame(rows, columns=["station_id", "shift_year", "before_c", "after_c"])

    return years.groupBy("station_id").applyInPandas(
        shifts, "station_id string, shift_year int, before_c double, after_c double"
    )


def weather_rolling_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_rolling_anomalies(read_table(spark, data_dir, "weather_obs"))


def station_shift_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_shift_years(read_table(spark, data_dir, "weather_obs"))
