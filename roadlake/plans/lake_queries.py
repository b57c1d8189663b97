"""Queries that run the lake's landing and cleaning jobs on a folder of input tables.

Each call lands the raw accident table in a fresh lake under the shared
checkpoint folder, runs the job and returns what the job wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlake.lake import Lake, new_lake
from roadlake.plans import jobs
from roadlake.operators import trends
from roadlake.plans.tables import BATCH_OF_ID_SQL, SILVER_ROWS_SQL, double_sql, raw_reports, severity_sql, with_silver
from roadlake.plans.tables import text_sql, timestamp_sql
from roadlake.schemas import DATE_PARTS
from roadlake.sources import bronze, silver


def land_all(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """Land the three bronze batches of the raw table."""
    jobs.ingest_batches(spark, raw_reports(spark, tables_dir), lake)


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over every bronze load date, read back from its partitioned tree."""
    lake = new_lake(spark, "build-silver")
    land_all(spark, tables_dir, lake)
    jobs.build_silver(spark, lake)
    return silver.read_partitioned(spark, lake.silver)


def rebuild_silver_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from load dates 2025-01-01 and 2025-01-03 only.

    A full silver tree is built first, so the rebuild shows that rows of the
    left-out date do not survive.
    """
    lake = new_lake(spark, "rebuild-silver")
    land_all(spark, tables_dir, lake)
    jobs.build_silver(spark, lake)
    jobs.build_silver(spark, lake, [date(2025, 1, 1), date(2025, 1, 3)])
    return silver.read_partitioned(spark, lake.silver)


def publish_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver published as accidents_db.silver_accidents, read back through SQL."""
    lake = new_lake(spark, "publish-silver")
    land_all(spark, tables_dir, lake)
    jobs.build_silver(spark, lake)
    return jobs.publish_silver(spark, lake, location=f"{lake.warehouse}/{jobs.DATABASE}.db")


def read_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of event year 2021, read below a glob with partition columns."""
    lake = new_lake(spark, "read-partitioned")
    land_all(spark, tables_dir, lake)
    jobs.build_silver(spark, lake)
    return silver.read_partitioned(spark, lake.silver, "year=2021/*/*")


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written as a year/month/day tree, summarized per folder."""
    lake = new_lake(spark, "write-partitioned")
    land_all(spark, tables_dir, lake)
    jobs.build_silver(spark, lake)
    return silver.folder_summary(silver.read_partitioned(spark, lake.silver), DATE_PARTS)


def read_bronze_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of load dates 2025-01-02 and 2025-01-03, read as one table."""
    lake = new_lake(spark, "read-bronze")
    land_all(spark, tables_dir, lake)
    return bronze.read_bronze(spark, lake, [date(2025, 1, 2), date(2025, 1, 3)])


def write_dated_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1 under 2025/01/01, batch 2 under 2025/01/02 twice; bronze read back.

    The repeated write replaces its date folder, so batch 2 appears once.
    """
    lake = new_lake(spark, "dated-batch")
    raw = raw_reports(spark, tables_dir)
    jobs.ingest_batch(spark, raw, lake, 1)
    jobs.ingest_batch(spark, raw, lake, 2)
    jobs.ingest_batch(spark, raw, lake, 2)
    landed = bronze.read_bronze(spark, lake, with_load_date=True)
    return landed.select("load_date", "ID")


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed load date: its rows, its newest start time and the rows over 30 days behind that."""
    lake = new_lake(spark, "late-reports")
    land_all(spark, tables_dir, lake)
    return trends.late_reports(bronze.read_bronze(spark, lake, with_load_date=True))


def quarantine_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that are of no use, as they were sent, with the columns at fault."""
    return jobs.quarantine_reports(spark, raw_reports(spark, tables_dir), new_lake(spark, "quarantine"))


# DuckDB SQL stating what each job leaves in the lake, over the raw table, for tests.
BUILD_SILVER_SQL = SILVER_ROWS_SQL
REBUILD_SILVER_DATES_SQL = with_silver(f"SELECT * FROM silver WHERE {BATCH_OF_ID_SQL} IN (1, 3)")
PUBLISH_SILVER_SQL = SILVER_ROWS_SQL
READ_PARTITIONED_SQL = with_silver("SELECT * FROM silver WHERE year = 2021")
WRITE_PARTITIONED_SQL = with_silver("SELECT year, month, day, count(*) AS rows FROM silver GROUP BY year, month, day")
READ_BRONZE_DATES_SQL = f"SELECT * FROM accident_reports WHERE {BATCH_OF_ID_SQL} IN (2, 3)"
WRITE_DATED_BATCH_SQL = f"""
SELECT CASE WHEN {BATCH_OF_ID_SQL} = 1 THEN DATE '2025-01-01' ELSE DATE '2025-01-02' END AS load_date, ID
FROM accident_reports WHERE {BATCH_OF_ID_SQL} IN (1, 2)
"""
LATE_REPORTS_SQL = with_silver(f"""
SELECT load_date, count(*) AS rows, any_value(newest) AS newest, count(*) FILTER (newest - Start_Time > INTERVAL 720 HOURS) AS late
FROM (SELECT *, max(Start_Time) OVER (PARTITION BY load_date) AS newest
      FROM (SELECT DATE '2024-12-31' + {BATCH_OF_ID_SQL} AS load_date, Start_Time FROM silver) landed) dated
GROUP BY load_date
""")
_FAULTS_SQL = {
    "Start_Time": f"{timestamp_sql('Start_Time')} IS NOT NULL",
    "Start_Lat": f"{double_sql('Start_Lat')} BETWEEN -90 AND 90",
    "Start_Lng": f"{double_sql('Start_Lng')} BETWEEN -180 AND 180",
    "Severity": f"{severity_sql('Severity')} BETWEEN 1 AND 4",
    "City": f"{text_sql('City')} <> ''",
    "State": f"{text_sql('State')} <> ''",
}
_REASONS_SQL = ", ".join(f"CASE WHEN {usable} THEN NULL ELSE '{name}' END" for name, usable in _FAULTS_SQL.items())
QUARANTINE_REPORTS_SQL = f"""
SELECT * FROM (SELECT ID, Start_Time, Start_Lat, Start_Lng, Severity, City, State,
                      list_filter([{_REASONS_SQL}], lambda reason: reason IS NOT NULL) AS reasons
               FROM accident_reports) judged
WHERE len(reasons) > 0
"""
