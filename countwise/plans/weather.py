"""Weather-station jobs over daily observations in long format (station, day,
element, value): temperature extremes, the wettest day, daily ranges, monthly
precipitation and coverage.

Only temperatures are scaled (tenths of a degree to degrees), and always after
aggregating, so ``323`` gives exactly ``32.3``. Element codes are compared
exactly: ``tmax`` or `` TMAX`` are not ``TMAX``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions.dates import strict_yyyymmdd, upper_month_name
from countwise.functions.numbers import tenths_to_units, two_decimals
from countwise.operators.aggregates import top_one
from countwise.sources.tables import read_table

VALID_DATE_SQL = "try_strptime(obs_date, '%Y%m%d')"
# DuckDB: a real yyyyMMdd date of exactly eight digits.
STRICT_DATE_SQL = f"CASE WHEN regexp_full_match(obs_date, '[0-9]{{8}}') THEN CAST({VALID_DATE_SQL} AS DATE) END"


def _element_values(weather: DataFrame, element: str) -> DataFrame:
    return weather.where((F.col("element") == element) & F.col("obs_value").isNotNull())


def min_temperature_by_station(weather: DataFrame) -> DataFrame:
    """Lowest TMIN per station in degrees; stations without TMIN get no row."""
    out = _element_values(weather, "TMIN").groupBy("station_id").agg(F.min("obs_value").alias("_v"))
    return out.select("station_id", tenths_to_units("_v").alias("min_temp_c"))


MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, min(obs_value) / 10.0 AS min_temp_c FROM weather_obs
WHERE element = 'TMIN' AND obs_value IS NOT NULL GROUP BY station_id
"""


def max_temperature_by_station(weather: DataFrame) -> DataFrame:
    """Highest TMAX per station in degrees; stations without TMAX get no row."""
    out = _element_values(weather, "TMAX").groupBy("station_id").agg(F.max("obs_value").alias("_v"))
    return out.select("station_id", tenths_to_units("_v").alias("max_temp_c"))


MAX_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, max(obs_value) / 10.0 AS max_temp_c FROM weather_obs
WHERE element = 'TMAX' AND obs_value IS NOT NULL GROUP BY station_id
"""


def wettest_day(weather: DataFrame) -> DataFrame:
    """The one PRCP record with a real date and the largest raw value; ties go
    to the later date, then the larger station id. No candidate, no row."""
    cands = _element_values(weather, "PRCP").withColumn("_d", strict_yyyymmdd("obs_date")).where(
        F.col("_d").isNotNull()
    )
    best = top_one(cands, [F.desc("obs_value"), F.desc("_d"), F.desc("station_id")])
    return best.select(
        "station_id",
        F.dayofmonth("_d").alias("day"),
        upper_month_name("_d").alias("month_name"),
        F.year("_d").alias("year"),
        F.col("obs_value").cast("double").alias("precipitation"),
    )


WETTEST_DAY_SQL = f"""
WITH c AS (SELECT station_id, obs_value, {STRICT_DATE_SQL} AS d FROM weather_obs
           WHERE element = 'PRCP' AND obs_value IS NOT NULL)
SELECT station_id, CAST(day(d) AS INTEGER) AS day, upper(monthname(d)) AS month_name,
       CAST(year(d) AS INTEGER) AS year, CAST(obs_value AS DOUBLE) AS precipitation
FROM c WHERE d IS NOT NULL ORDER BY obs_value DESC, d DESC, station_id DESC LIMIT 1
"""


def station_temperature_report(weather: DataFrame) -> DataFrame:
    """Report lines ``<station>'s minimum temperature :<t> C`` and the same for
    the maximum, ``<t>`` with exactly two decimals. Lines are unordered."""
    lows = min_temperature_by_station(weather).select(
        F.format_string("%s's minimum temperature :%s C", "station_id", two_decimals("min_temp_c")).alias("line")
    )
    highs = max_temperature_by_station(weather).select(
        F.format_string("%s's maximum temperature :%s C", "station_id", two_decimals("max_temp_c")).alias("line")
    )
    return lows.unionByName(highs)


STATION_TEMPERATURE_REPORT_SQL = f"""
SELECT station_id || '''s minimum temperature :' || printf('%.2f', min_temp_c) || ' C' AS line
FROM ({MIN_TEMPERATURE_BY_STATION_SQL})
UNION ALL
SELECT station_id || '''s maximum temperature :' || printf('%.2f', max_temp_c) || ' C' AS line
FROM ({MAX_TEMPERATURE_BY_STATION_SQL})
"""


def _dated_temperatures(weather: DataFrame) -> DataFrame:
    return weather.where(
        F.col("element").isin("TMAX", "TMIN") & F.col("obs_value").isNotNull()
    ).withColumn("obs_day", strict_yyyymmdd("obs_date")).where(F.col("obs_day").isNotNull())


def _tmax() -> Column:
    return F.max(F.when(F.col("element") == "TMAX", F.col("obs_value")))


def _tmin() -> Column:
    return F.min(F.when(F.col("element") == "TMIN", F.col("obs_value")))


def station_daily_temperature_range(weather: DataFrame) -> DataFrame:
    """Per station and real day with both TMAX and TMIN: max, min and spread."""
    daily = _dated_temperatures(weather).groupBy("station_id", "obs_day").agg(
        _tmax().alias("_hi"), _tmin().alias("_lo")
    )
    both = daily.where(F.col("_hi").isNotNull() & F.col("_lo").isNotNull())
    hi, lo = tenths_to_units("_hi"), tenths_to_units("_lo")
    return both.select(
        "station_id",
        F.col("obs_day").alias("obs_date"),
        hi.alias("tmax_c"),
        lo.alias("tmin_c"),
        (hi - lo).alias("range_c"),
    )


STATION_DAILY_TEMPERATURE_RANGE_SQL = f"""
WITH t AS (SELECT station_id, {STRICT_DATE_SQL} AS d, element, obs_value FROM weather_obs
           WHERE element IN ('TMAX', 'TMIN') AND obs_value IS NOT NULL),
     g AS (SELECT station_id, d, max(CASE WHEN element = 'TMAX' THEN obs_value END) AS hi,
                  min(CASE WHEN element = 'TMIN' THEN obs_value END) AS lo
           FROM t WHERE d IS NOT NULL GROUP BY station_id, d)
SELECT station_id, d AS obs_date, hi / 10.0 AS tmax_c, lo / 10.0 AS tmin_c, hi / 10.0 - lo / 10.0 AS range_c
FROM g WHERE hi IS NOT NULL AND lo IS NOT NULL
"""


def yearly_station_extremes(weather: DataFrame) -> DataFrame:
    """Per station and year of real dates: lowest TMIN and highest TMAX."""
    yearly = _dated_temperatures(weather).groupBy("station_id", F.year("obs_day").alias("year")).agg(
        _tmin().alias("_lo"), _tmax().alias("_hi")
    )
    return yearly.select(
        "station_id", "year", tenths_to_units("_lo").alias("min_temp_c"), tenths_to_units("_hi").alias("max_temp_c")
    )


YEARLY_STATION_EXTREMES_SQL = f"""
WITH t AS (SELECT station_id, {STRICT_DATE_SQL} AS d, element, obs_value FROM weather_obs
           WHERE element IN ('TMAX', 'TMIN') AND obs_value IS NOT NULL)
SELECT station_id, CAST(year(d) AS INTEGER) AS year,
       min(CASE WHEN element = 'TMIN' THEN obs_value END) / 10.0 AS min_temp_c,
       max(CASE WHEN element = 'TMAX' THEN obs_value END) / 10.0 AS max_temp_c
FROM t WHERE d IS NOT NULL GROUP BY 1, 2
"""


def hottest_day_per_station(weather: DataFrame) -> DataFrame:
    """Per station: the real day with the largest TMAX (ties to the later day)."""
    tmax = _element_values(weather, "TMAX").withColumn("_d", strict_yyyymmdd("obs_date")).where(
        F.col("_d").isNotNull()
    )
    # The value in the high 32 bits and the day number (shifted to be
    # non-negative) in the low 32 bits: the largest key is the largest value,
    # ties to the later day, and a plain max keeps hash aggregation.
    day = F.unix_date("_d").cast("long") + F.lit(1 << 31)
    key = F.shiftleft(F.col("obs_value").cast("long"), 32) + day
    best = tmax.groupBy("station_id").agg(F.max(key).alias("_k"))
    value = F.shiftright(F.col("_k"), 32)
    best_day = F.date_from_unix_date((F.col("_k").bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(1 << 31)).cast("int"))
    return best.select("station_id", best_day.alias("obs_date"), tenths_to_units(value).alias("max_temp_c"))


HOTTEST_DAY_PER_STATION_SQL = f"""
WITH t AS (SELECT station_id, obs_value, {STRICT_DATE_SQL} AS d FROM weather_obs
           WHERE element = 'TMAX' AND obs_value IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_value DESC, d DESC) AS rn
           FROM t WHERE d IS NOT NULL)
SELECT station_id, d AS obs_date, obs_value / 10.0 AS max_temp_c FROM r WHERE rn = 1
"""


def monthly_precipitation_totals(weather: DataFrame) -> DataFrame:
    """Per station and month: PRCP total, rainy days and rows, exact copies of a
    row counted once."""
    prcp = _element_values(weather, "PRCP").withColumn("_d", strict_yyyymmdd("obs_date")).where(
        F.col("_d").isNotNull()
    )
    distinct_rows = prcp.dropDuplicates(list(weather.columns))
    return distinct_rows.groupBy("station_id", F.year("_d").alias("year"), F.month("_d").alias("month")).agg(
        F.sum(F.col("obs_value").cast("long")).alias("total_prcp"),
        F.countDistinct(F.when(F.col("obs_value") > 0, F.col("_d"))).alias("rainy_days"),
        F.count(F.lit(1)).alias("n_obs"),
    )


MONTHLY_PRECIPITATION_TOTALS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM weather_obs WHERE element = 'PRCP' AND obs_value IS NOT NULL),
     t AS (SELECT *, {STRICT_DATE_SQL} AS d FROM u)
SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(obs_value) AS BIGINT) AS total_prcp, count(DISTINCT CASE WHEN obs_value > 0 THEN d END) AS rainy_days,
       count(*) AS n_obs
FROM t WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""


def station_element_coverage(weather: DataFrame) -> DataFrame:
    """Per station and element as stored: rows, distinct real days, first and
    last real day."""
    dated = weather.withColumn("_d", strict_yyyymmdd("obs_date"))
    return dated.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("_d").alias("n_days"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
    )


STATION_ELEMENT_COVERAGE_SQL = f"""
WITH t AS (SELECT station_id, element, {STRICT_DATE_SQL} AS d FROM weather_obs)
SELECT station_id, element, count(*) AS n_rows, count(DISTINCT d) AS n_days, min(d) AS first_date, max(d) AS last_date
FROM t GROUP BY station_id, element
"""


def _w(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def min_temperature_by_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_temperature_by_station(_w(spark, data_dir))


def max_temperature_by_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_temperature_by_station(_w(spark, data_dir))


def wettest_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wettest_day(_w(spark, data_dir))


def station_temperature_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_report(_w(spark, data_dir))


def station_daily_temperature_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_temperature_range(_w(spark, data_dir))


def yearly_station_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_station_extremes(_w(spark, data_dir))


def hottest_day_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hottest_day_per_station(_w(spark, data_dir))


def monthly_precipitation_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_precipitation_totals(_w(spark, data_dir))


def station_element_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_element_coverage(_w(spark, data_dir))


def longest_dry_spell_per_station(weather: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive days that all report no precipitation; of
    equally long ones, the last. A day without a report ends a run."""
    day = strict_yyyymmdd("obs_date")
    days = (
        _element_values(weather, "PRCP").select("station_id", day.alias("day"), "obs_value")
        .where(F.col("day").isNotNull())
        .groupBy("station_id", "day").agg(F.max("obs_value").alias("most"))
        .where(F.col("most") <= 0)
    )
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    spells = days.withColumn("run", F.unix_date("day") - place).groupBy("station_id", "run").agg(
        F.count("*").cast("int").alias("days"), F.max("day").alias("end_date"), F.min("day").alias("start_date")
    )
    longest = spells.groupBy("station_id").agg(F.max(F.struct("days", "end_date", "start_date")).alias("best"))
    return longest.select("station_id", "best.start_date", "best.end_date", "best.days")


LONGEST_DRY_SPELL_SQL = f"""
WITH v AS (SELECT station_id, {STRICT_DATE_SQL} AS d, obs_value FROM weather_obs
           WHERE element = 'PRCP' AND obs_value IS NOT NULL),
     dry AS (SELECT station_id, CAST(d AS DATE) AS d FROM v WHERE d IS NOT NULL
             GROUP BY station_id, d HAVING max(obs_value) <= 0),
     g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY station_id ORDER BY d) AS INTEGER) AS run FROM dry),
     s AS (SELECT station_id, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS days
           FROM g GROUP BY station_id, run)
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY days DESC, end_date DESC) = 1
"""


def longest_dry_spell_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_dry_spell_per_station(read_table(spark, data_dir, "weather_obs"))
