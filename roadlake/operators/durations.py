"""How long accidents affect the road, as exact quantiles of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.parsing import has_clock, normalize_text, parse_severity, parse_timestamp
from roadlake.lake import stored

MINUTE = 60_000_000


def grouped_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], width: int = MINUTE
) -> DataFrame:
    """(keys, count, p<percent> ...): per group, the smallest value that so many percent do not exceed.

    ``value`` is a whole number of 0 or more. Results are values of actual rows. Null
    is a key like any other. Rows are counted per value, then per range
    of ``width`` values; only the range that holds a quantile is looked at
    value by value, so no task sorts the values of a whole group.
    """
    bin_of = F.floor(F.col(value) / width).alias("bin")
    counts = stored(
        rows.select(*keys, value, bin_of).groupBy(*keys, "bin", value).agg(F.count("*").alias("n")), "value-counts"
    )
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy("bin"))
    bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("n").alias("n"))
        .select(*keys, "bin", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.sum("n").over(group).alias("count"))
    )
    wanted = F.explode(F.array(*[F.lit(p) for p in percents])).alias("percent")
    rank = F.expr("(count * percent + 99) div 100").alias("rank")
    targets = bins.select("*", wanted).select("*", rank).where("before < rank AND rank <= upto")

    sought = targets.select("percent", "count", "rank", "before", *[F.col(k).alias(f"of_{k}") for k in (*keys, "bin")])
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in (*keys, "bin")]
    in_bin = Window.partitionBy(*keys, "percent").orderBy(value)
    found = counts.join(sought, same).withColumn("reached", F.col("before") + F.sum("n").over(in_bin))
    return found.where("reached >= rank").groupBy(*keys).agg(
        F.max("count").alias("count"),
        *[F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents],
    )


def clearance_times(raw: DataFrame) -> DataFrame:
    """(State, Severity, count, median_min, p90_min): minutes from the start of an accident to its clearance.

    Only reports count whose start and end are readable, both with a time of
    day, and in order. Both figures are durations of actual reports.
    """
    start, end = parse_timestamp("Start_Time"), parse_timestamp("End_Time")
    timed = raw.where(has_clock("Start_Time") & has_clock("End_Time")).select(
        normalize_text("State").alias("State"),
        parse_severity("Severity").alias("Severity"),
        (F.unix_micros(end) - F.unix_micros(start)).alias("duration"),
    )
    found = grouped_quantiles(timed.where("duration >= 0"), ["State", "Severity"], "duration", (50, 90))
    return found.select(
        "State", "Severity", "count", (F.col("p50") / MINUTE).alias("median_min"), (F.col("p90") / MINUTE).alias("p90_min")
    )
