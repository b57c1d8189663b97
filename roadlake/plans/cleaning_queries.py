"""Queries that show how raw accident text is landed, split and cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.buckets import load_batch
from roadlake.functions.naming import sanitized_names
from roadlake.functions.parsing import (
    date_parts,
    normalize_text as normalize,
    parse_double,
    parse_severity as severity_of,
    parse_timestamp as timestamp_of,
)
from roadlake.operators.cleaning import cleaning_audit as audit
from roadlake.operators.cleaning import distinct_parsed
from roadlake.operators.quality import duplicate_reports as duplicates
from roadlake.schemas import RAW_SCHEMA
from roadlake.plans.tables import (
    BATCH_OF_ID_SQL,
    DOUBLE_OF_RAW_SQL,
    SEVERITY_OF_RAW_SQL,
    TEXT_OF_RAW_SQL,
    TIMESTAMP_OF_RAW_SQL,
    double_sql,
    raw_reports,
    severity_sql,
    silver_rows,
    timestamp_sql,
    with_silver,
)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw start-time text and the UTC timestamp it denotes."""
    return distinct_parsed(raw_reports(spark, tables_dir), "Start_Time", timestamp_of, "Start_Time")


def parse_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw latitude or longitude text and the double it spells."""
    raw = raw_reports(spark, tables_dir)
    both = raw.select(F.col("Start_Lat").alias("text")).unionByName(raw.select(F.col("Start_Lng").alias("text")))
    return distinct_parsed(both, "text", parse_double, "value")


def parse_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw severity text and its integer class."""
    return distinct_parsed(raw_reports(spark, tables_dir), "Severity", severity_of, "value")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw city text and its normalized form."""
    return distinct_parsed(raw_reports(spark, tables_dir), "City", normalize, "normalized")


def date_parts_of_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct parsed start time with its UTC year, month and day."""
    times = silver_rows(spark, tables_dir).select("Start_Time").where(F.col("Start_Time").isNotNull()).distinct()
    return times.select("Start_Time", *date_parts("Start_Time"))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column: raw nulls, parse failures and parsed values."""
    return audit(raw_reports(spark, tables_dir))


def split_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct report ID and the load batch it lands in."""
    ids = raw_reports(spark, tables_dir).select("ID").distinct()
    return ids.select("ID", load_batch("ID").alias("batch"))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch: rows, exact repeated lines and IDs carried by different rows."""
    return duplicates(raw_reports(spark, tables_dir), load_batch("ID"))


def sanitize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw column: its position, name and the name it lands under.

    Fails when two landed names would collide ignoring case.
    """
    names = raw_reports(spark, tables_dir).columns
    rows = [(i, n, s) for i, (n, s) in enumerate(zip(names, sanitized_names(names)), start=1)]
    return spark.createDataFrame(rows, "position int, name string, sanitized string")


# DuckDB SQL stating each query over the raw table, for tests.
PARSE_TIMESTAMP_SQL = f"""
SELECT raw, {TIMESTAMP_OF_RAW_SQL} AS Start_Time
FROM (SELECT DISTINCT Start_Time AS raw FROM accident_reports WHERE Start_Time IS NOT NULL) d
"""
PARSE_COORDINATES_SQL = f"""
SELECT raw, {DOUBLE_OF_RAW_SQL} AS value
FROM (SELECT Start_Lat AS raw FROM accident_reports UNION SELECT Start_Lng FROM accident_reports) d
WHERE raw IS NOT NULL
"""
PARSE_SEVERITY_SQL = f"""
SELECT raw, {SEVERITY_OF_RAW_SQL} AS value
FROM (SELECT DISTINCT Severity AS raw FROM accident_reports WHERE Severity IS NOT NULL) d
"""
NORMALIZE_TEXT_SQL = f"""
SELECT raw, {TEXT_OF_RAW_SQL} AS normalized
FROM (SELECT DISTINCT City AS raw FROM accident_reports WHERE City IS NOT NULL) d
"""
DATE_PARTS_SQL = with_silver(
    "SELECT DISTINCT Start_Time, year, month, day FROM silver WHERE Start_Time IS NOT NULL"
)
CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"column\", count(*) FILTER ({name} IS NULL) AS raw_null, "
    f"count(*) FILTER ({name} IS NOT NULL AND {parsed} IS NULL) AS failed, "
    f"count({parsed}) AS parsed FROM accident_reports"
    for name, parsed in (
        ("Start_Time", timestamp_sql("Start_Time")),
        ("Start_Lat", double_sql("Start_Lat")),
        ("Start_Lng", double_sql("Start_Lng")),
        ("Severity", severity_sql("Severity")),
    )
)
SPLIT_BATCHES_SQL = f"SELECT ID, {BATCH_OF_ID_SQL} AS batch FROM (SELECT DISTINCT ID FROM accident_reports) d"
SANITIZE_COLUMNS_SQL = r"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
  CASE WHEN regexp_matches(column_name, '[ (){};=\n\t]')
       THEN replace(replace(replace(replace(column_name, ' ', '_'), '(', ''), ')', ''), '/', '_')
       ELSE column_name END AS sanitized
FROM information_schema.columns WHERE table_name = 'accident_reports'
"""
_RAW_COLUMNS = ", ".join(f.name for f in RAW_SCHEMA.fields)
DUPLICATE_REPORTS_SQL = f"""
SELECT batch, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows - contents) AS BIGINT) AS repeated_rows,
       count(*) FILTER (contents >= 2) AS shared_ids
FROM (SELECT batch, ID, count(*) AS contents, sum(rows) AS rows
      FROM (SELECT {BATCH_OF_ID_SQL} AS batch, {_RAW_COLUMNS}, count(*) AS rows
            FROM accident_reports GROUP BY ALL) lines
      GROUP BY batch, ID) ids
GROUP BY batch
"""
