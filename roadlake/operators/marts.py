"""Counts and rankings over silver: the gold table and the data-mart metrics.

Every count is a hash aggregate with a partial step in each task, so only one
row per key and task crosses the shuffle, however skewed the keys are (a city
holding a third of all rows costs one partial row per task). Rankings use
``orderBy(...).limit(k)``, which Spark plans as a per-task top-k merged on one
node, never a global sort or window over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.parsing import normalize_text, parse_severity, utc_day, utc_hour


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats counted each time."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in order; a missing column is an error."""
    return df.select(*cols)


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key combination; null is a key value like any other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int, by: str = "count", ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``by``; ties broken ascending, nulls last."""
    order: list[Column] = [F.col(by).desc()] + [F.col(t).asc_nulls_last() for t in ties]
    return counts.orderBy(*order).limit(k)


def city_counts(silver: DataFrame) -> DataFrame:
    """Rows per normalized City; namesakes in different states merge."""
    return count_by(silver.select("City"), ["City"])


def top_cities(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k cities with most rows, ties by City ascending with null last."""
    return top_k(city_counts(silver), k, ties=["City"])


def geo_metrics(silver: DataFrame) -> DataFrame:
    """Rows per (State, City) place."""
    return count_by(silver.select("State", "City"), ["State", "City"])


def top_places(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k (State, City) places with most rows, ties by State then City."""
    return top_k(geo_metrics(silver), k, ties=["State", "City"])


def state_counts(silver: DataFrame) -> DataFrame:
    """Rows per normalized State code; unknown codes are data."""
    return count_by(silver.select("State"), ["State"])


def time_metrics(silver: DataFrame) -> DataFrame:
    """Rows per event date; rows without a parsed time form one null group."""
    return count_by(silver.select("year", "month", "day"), ["year", "month", "day"])


def monthly_counts(silver: DataFrame) -> DataFrame:
    """Rows per event year and month."""
    return count_by(silver.select("year", "month"), ["year", "month"])


def city_severity_counts(silver: DataFrame) -> DataFrame:
    """Rows per (City, Severity) pair, out-of-range classes included."""
    return count_by(silver.select("City", "Severity"), ["City", "Severity"])


def state_severity_counts(silver: DataFrame) -> DataFrame:
    """Rows per (State, Severity) pair, the severity mix of each state."""
    return count_by(silver.select("State", "Severity"), ["State", "Severity"])


def weekday_hour_counts(silver: DataFrame) -> DataFrame:
    """Rows per UTC day of week (1 = Sunday .. 7 = Saturday) and hour of day.

    Rows without a parsed start time form one group with null weekday and hour.
    """
    slots = silver.select(F.dayofweek(utc_day("Start_Time")).alias("weekday"), utc_hour("Start_Time").alias("hour"))
    return count_by(slots, ["weekday", "hour"])


def severity_by_weather(raw: DataFrame) -> DataFrame:
    """Rows per weather condition, day or night, and Severity, with their share within the condition and time of day."""
    known = [normalize_text(c).alias(c) for c in ("Weather_Condition", "Sunrise_Sunset")]
    counts = count_by(
        raw.select(*known, parse_severity("Severity").alias("Severity")),
        ["Weather_Condition", "Sunrise_Sunset", "Severity"],
    )
    alike = Window.partitionBy("Weather_Condition", "Sunrise_Sunset")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(alike))


def severity_counts(frame: DataFrame) -> DataFrame:
    """Rows per Severity class."""
    return count_by(frame.select("Severity"), ["Severity"])


def namesake_cities(silver: DataFrame) -> DataFrame:
    """Cities seen in two or more states, with the number of states and rows.

    Counting per (City, State) first keeps both shuffles at one partial row
    per key and task instead of a distinct over all rows.
    """
    places = count_by(
        silver.select("City", "State").where(F.col("City").isNotNull() & F.col("State").isNotNull()),
        ["City", "State"],
    )
    return (
        places.groupBy("City")
        .agg(F.count(F.lit(1)).alias("states"), F.sum("count").alias("count"))
        .where(F.col("states") >= 2)
    )


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str = "City", few: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is among ``keys``; null never matches.

    A left semi join returns each row at most once however the key list is
    built. ``few`` states a proven small bound, such as a top-k list, and
    broadcasts the keys; otherwise adaptive execution picks the join by size.
    """
    right = keys.select(on).where(F.col(on).isNotNull())
    return df.join(F.broadcast(right) if few else right, on=on, how="left_semi").select(*df.columns)
