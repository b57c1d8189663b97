"""Data-mart queries over the silver rows of a folder of input tables.

Each function takes the session and the folder holding the tables and returns
a DataFrame; nothing is collected. The gold ranking is also written, to a
fresh lake folder under the shared checkpoint folder, and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.lake import new_lake
from roadlake.operators import durations, hotspots, marts, roads, sketches, trends
from roadlake.plans import jobs
from roadlake.plans.tables import raw_reports, severity_sql, silver_rows, text_sql, timestamp_sql, with_silver


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table: the 20 cities with most accident rows, written and read back."""
    lake = new_lake(spark, "top-cities")
    return jobs.write_gold(spark, silver_rows(spark, tables_dir), lake)


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per normalized city, no limit."""
    return marts.city_counts(silver_rows(spark, tables_dir))


def geo_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per (State, City)."""
    return marts.geo_metrics(silver_rows(spark, tables_dir))


def time_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per event date."""
    return marts.time_metrics(silver_rows(spark, tables_dir))


def top_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 (State, City) places with most accident rows."""
    return marts.top_places(silver_rows(spark, tables_dir))


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per normalized state code."""
    return marts.state_counts(silver_rows(spark, tables_dir))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per event year and month."""
    return marts.monthly_counts(silver_rows(spark, tables_dir))


def city_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per (City, Severity)."""
    return marts.city_severity_counts(silver_rows(spark, tables_dir))


def state_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per (State, Severity): the severity mix of each state."""
    return marts.state_severity_counts(silver_rows(spark, tables_dir))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per UTC day of week and hour of day."""
    return marts.weekday_hour_counts(silver_rows(spark, tables_dir))


def namesake_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose name occurs in more than one state."""
    return marts.namesake_cities(silver_rows(spark, tables_dir))


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of densely hit map cells, with their size, accident rows and centre."""
    return hotspots.accident_hotspots(silver_rows(spark, tables_dir))


def city_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's accident rows per month against the same month a year earlier."""
    return trends.city_trends(silver_rows(spark, tables_dir))


def severity_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The severity mix under each weather condition, by day and by night."""
    return marts.severity_by_weather(raw_reports(spark, tables_dir))


def clearance_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical and the slowest tenth of clearance times per state and severity."""
    return durations.clearance_times(raw_reports(spark, tables_dir))


def dangerous_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows and mean severity of the roads that descriptions name, per state."""
    return roads.dangerous_roads(silver_rows(spark, tables_dir))


def approx_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated counts of every city holding at least 1% of all rows, in one bounded pass."""
    return sketches.frequent_items(silver_rows(spark, tables_dir), "City", support=0.01)


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 20 largest cities, in one bounded pass."""
    return sketches.approx_top_k(silver_rows(spark, tables_dir), "City", k=20)


def approx_distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct cities per state."""
    return sketches.approx_distinct(silver_rows(spark, tables_dir), "State", "City", name="cities")


# DuckDB SQL stating each exact mart query over the raw table, for tests.
CITY_COUNTS_SQL = with_silver("SELECT City, count(*) AS count FROM silver GROUP BY City")
TOP_CITIES_SQL = with_silver(
    "SELECT City, count(*) AS count FROM silver GROUP BY City ORDER BY count DESC, City ASC NULLS LAST LIMIT 20"
)
GEO_METRICS_SQL = with_silver("SELECT State, City, count(*) AS count FROM silver GROUP BY State, City")
TIME_METRICS_SQL = with_silver("SELECT year, month, day, count(*) AS count FROM silver GROUP BY year, month, day")
TOP_PLACES_SQL = with_silver(
    "SELECT State, City, count(*) AS count FROM silver GROUP BY State, City "
    "ORDER BY count DESC, State ASC NULLS LAST, City ASC NULLS LAST LIMIT 20"
)
STATE_COUNTS_SQL = with_silver("SELECT State, count(*) AS count FROM silver GROUP BY State")
MONTHLY_COUNTS_SQL = with_silver("SELECT year, month, count(*) AS count FROM silver GROUP BY year, month")
CITY_SEVERITY_COUNTS_SQL = with_silver(
    "SELECT City, Severity, count(*) AS count FROM silver GROUP BY City, Severity"
)
NAMESAKE_CITIES_SQL = with_silver(
    "SELECT City, count(DISTINCT State) AS states, count(*) AS count FROM silver "
    "WHERE City IS NOT NULL AND State IS NOT NULL GROUP BY City HAVING count(DISTINCT State) >= 2"
)
STATE_SEVERITY_COUNTS_SQL = with_silver(
    "SELECT State, Severity, count(*) AS count FROM silver GROUP BY State, Severity"
)
WEEKDAY_HOUR_COUNTS_SQL = with_silver(
    "SELECT CAST(dayofweek(Start_Time) + 1 AS INTEGER) AS weekday, CAST(hour(Start_Time) AS INTEGER) AS hour, "
    "count(*) AS count FROM silver GROUP BY ALL"
)

ACCIDENT_HOTSPOTS_SQL = with_silver("""
SELECT * FROM (
  WITH RECURSIVE cells AS (
    SELECT CAST(floor(Start_Lat * 20) AS INTEGER) AS lat_cell, CAST(floor(Start_Lng * 20) AS INTEGER) AS lng_cell,
           count(*) AS n, sum(Start_Lat) AS lat, sum(Start_Lng) AS lng
    FROM silver WHERE Start_Lat BETWEEN -90 AND 90 AND Start_Lng BETWEEN -180 AND 180 GROUP BY ALL),
  dense AS (SELECT * FROM cells WHERE n * (SELECT count(*) FROM cells) >= 3 * (SELECT sum(n) FROM cells)),
  reached AS (
    SELECT lat_cell, lng_cell, lat_cell AS to_lat, lng_cell AS to_lng FROM dense
    UNION
    SELECT r.lat_cell, r.lng_cell, d.lat_cell, d.lng_cell FROM reached r
    JOIN dense d ON abs(d.lat_cell - r.to_lat) <= 1 AND abs(d.lng_cell - r.to_lng) <= 1),
  named AS (SELECT to_lat, to_lng, min({'lat': lat_cell, 'lng': lng_cell}) AS first_cell FROM reached GROUP BY ALL)
  SELECT first_cell.lat AS lat_cell, first_cell.lng AS lng_cell, count(*) AS cells, CAST(sum(n) AS BIGINT) AS count,
         sum(lat) / sum(n) AS center_lat, sum(lng) / sum(n) AS center_lng
  FROM named JOIN dense ON lat_cell = to_lat AND lng_cell = to_lng GROUP BY first_cell)
""")
CITY_TRENDS_SQL = with_silver("""
SELECT State, City, CAST(period // 12 AS INTEGER) AS year, CAST(period % 12 + 1 AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS count,
       CASE WHEN period - 12 >= (SELECT min(year * 12 + month - 1) FROM silver) THEN CAST(sum(earlier) AS BIGINT) END AS last_year,
       CASE WHEN period - 12 >= (SELECT min(year * 12 + month - 1) FROM silver)
            THEN CAST(sum(n) - sum(earlier) AS BIGINT) END AS change
FROM (SELECT State, City, year * 12 + month - 1 AS period, 1 AS n, 0 AS earlier FROM silver WHERE year IS NOT NULL
      UNION ALL
      SELECT State, City, year * 12 + month + 11, 0, 1 FROM silver WHERE year IS NOT NULL) months
WHERE period <= (SELECT max(year * 12 + month - 1) FROM silver)
GROUP BY State, City, period
""")
SEVERITY_BY_WEATHER_SQL = f"""
SELECT *, CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY Weather_Condition, Sunrise_Sunset) AS share
FROM (SELECT {text_sql("Weather_Condition")} AS Weather_Condition, {text_sql("Sunrise_Sunset")} AS Sunrise_Sunset,
             {severity_sql("Severity")} AS Severity, count(*) AS count
      FROM accident_reports GROUP BY ALL) counts
"""
_WITH_CLOCK_SQL = "length(trim({0}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) > 10"
CLEARANCE_TIMES_SQL = f"""
SELECT State, Severity, count(*) AS count, min(minutes) FILTER (2 * place >= rows) AS median_min,
       min(minutes) FILTER (10 * place >= 9 * rows) AS p90_min
FROM (SELECT *, row_number() OVER (PARTITION BY State, Severity ORDER BY minutes) AS place,
             count(*) OVER (PARTITION BY State, Severity) AS rows
      FROM (SELECT {text_sql("State")} AS State, {severity_sql("Severity")} AS Severity,
                   (epoch_us({timestamp_sql("End_Time")}) - epoch_us({timestamp_sql("Start_Time")})) / 6e7 AS minutes
            FROM accident_reports
            WHERE {_WITH_CLOCK_SQL.format("Start_Time")} AND {_WITH_CLOCK_SQL.format("End_Time")}) timed
      WHERE minutes >= 0) ranked
GROUP BY State, Severity
"""
DANGEROUS_ROADS_SQL = with_silver(r"""
SELECT State, road, count(*) AS count, avg(Severity) FILTER (Severity BETWEEN 1 AND 4) AS mean_severity
FROM (SELECT State, Severity, unnest(list_distinct(regexp_extract_all(
        Description, '(?:^|[^\pL\p{Nd}])((?:i|us|sr|cr)-[0-9]+[\pL\p{Nd}]*)', 1))) AS road FROM silver) named
WHERE regexp_full_match(road, '[a-z]+-[0-9]+') GROUP BY State, road
""")
