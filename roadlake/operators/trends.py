"""Changes over time: places against the year before, and reports that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.parsing import parse_timestamp
from roadlake.lake import stored
from roadlake.operators.marts import count_by

#: Reports further behind the newest one of their batch are late.
LATE_DAYS = 30


def city_trends(silver: DataFrame) -> DataFrame:
    """(State, City, year, month, count, last_year, change): each place's months against the year before.

    A place has a row for every month in which it has accidents or had some twelve
    months earlier, but none after the newest month of all rows. ``last_year`` and
    ``change`` are null where the data does not reach back that far. Null is a
    place like any other; rows without a parsed start time are left out.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    counts = stored(
        count_by(silver.where("Start_Time IS NOT NULL").select("State", "City", month), ["State", "City", "at"]),
        "monthly-places",
    )
    oldest, newest = counts.agg(F.min("at"), F.max("at")).first()
    # Each count stands for its own month and, as last year's, for the month a year later.
    now = counts.select("State", "City", "at", "count", F.lit(0).alias("last_year"))
    later = counts.select("State", "City", F.col("at") + 12, F.lit(0), "count").where(F.col("at") + 12 <= F.lit(newest))
    both = now.union(later).groupBy("State", "City", "at").agg(
        F.sum("count").alias("count"), F.sum("last_year").alias("last_year")
    )
    known = F.when(F.col("at") - 12 >= F.lit(oldest), F.col("last_year"))
    return both.select(
        "State",
        "City",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        "count",
        known.alias("last_year"),
        (F.col("count") - known).alias("change"),
    )


def late_reports(landed: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """(load_date, rows, newest, late): how many reports of each load date lie far behind its newest one.

    ``landed`` holds raw reports with their ``load_date``. A report is late if it
    started more than ``days`` times 24 hours before the newest start of
    its load date. Reports without a readable start time count as rows only.
    """
    times = landed.select("load_date", parse_timestamp("Start_Time").alias("Start_Time"))
    # One row for each load date, of which a lake gets one a day.
    newest = F.broadcast(times.groupBy("load_date").agg(F.max("Start_Time").alias("newest")))
    behind = F.unix_micros("newest") - F.unix_micros("Start_Time")
    return (
        times.join(newest, "load_date")
        .groupBy("load_date")
        .agg(
            F.count("*").alias("rows"),
            F.max("newest").alias("newest"),
            F.count_if(behind > days * 86_400_000_000).alias("late"),
        )
    )
