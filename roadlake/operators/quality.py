"""Data-quality reports on the raw export before it reaches silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.operators.cleaning import clean_reports

#: Columns without which a report is of no use, in the order in which faults are listed.
REQUIRED = ("Start_Time", "Start_Lat", "Start_Lng", "Severity", "City", "State")


def duplicate_reports(raw: DataFrame, batch: Column) -> DataFrame:
    """Per batch: rows, exact repeats of an earlier line, and IDs shared by different rows.

    A line's content is a SHA-256 of all its values (nulls kept apart from
    empty text by field name), so repeats are found by counting
    (batch, ID, content) groups: each level is a partial aggregation, and a
    repeated line or ID holding a large share of rows costs one partial row per
    task.
    """
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    lines = raw.select(batch.alias("batch"), F.col("ID"), content.alias("content"))
    per_content = lines.groupBy("batch", "ID", "content").agg(F.count(F.lit(1)).alias("rows"))
    per_id = per_content.groupBy("batch", "ID").agg(
        F.count(F.lit(1)).alias("contents"), F.sum("rows").alias("rows")
    )
    return per_id.groupBy("batch").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("contents")).alias("repeated_rows"),
        F.count_if(F.col("contents") >= 2).alias("shared_ids"),
    )


def judged_reports(raw: DataFrame) -> DataFrame:
    """Silver rows with ``reasons``, the columns at fault, and the text these held, as ``raw_<column>``.

    A report is usable, and has no reasons, if it has a start time, coordinates on the
    globe, a severity from 1 to 4, a city and a state.
    """
    as_sent = [F.col(c).alias(f"raw_{c}") for c in REQUIRED]
    cleaned = clean_reports(raw.select("*", *as_sent), keep=[f"raw_{c}" for c in REQUIRED])
    usable = {
        "Start_Time": F.col("Start_Time").isNotNull(),
        "Start_Lat": F.col("Start_Lat").between(-90, 90),
        "Start_Lng": F.col("Start_Lng").between(-180, 180),
        "Severity": F.col("Severity").between(1, 4),
        "City": F.col("City") != "",
        "State": F.col("State") != "",
    }
    faults = [F.when(~F.coalesce(usable[c], F.lit(False)), F.lit(c)) for c in REQUIRED]
    return cleaned.withColumn("reasons", F.array_compact(F.array(*faults)))
