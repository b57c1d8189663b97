"""Loading the input tables from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``. The raw accident export is typed as
a headered CSV reader with declared types sees it; silver rows are derived from
it with the cleaning projection, so a query reads only the raw columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators.cleaning import clean_reports

ACCIDENT_REPORTS = "accident_reports"
SEVERITY_PREDICTIONS = "severity_predictions"
METRICS_DOCUMENTS = "metrics_documents"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder, by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw accident export."""
    return load_table(spark, tables_dir, ACCIDENT_REPORTS)


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the whole raw export: one cleaned row per raw row."""
    return clean_reports(raw_reports(spark, tables_dir))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored by severity model runs."""
    return load_table(spark, tables_dir, SEVERITY_PREDICTIONS)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metrics documents."""
    return load_table(spark, tables_dir, METRICS_DOCUMENTS)


# DuckDB SQL for tests: each cleaning rule as an SQL expression over a raw column.
_WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DECIMAL_SQL = r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$'"
_TIMESTAMP_SHAPE_SQL = r"'\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)?'"


def double_sql(col: str) -> str:
    """SQL: the decimal number a text column spells, as a double; null otherwise."""
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {_DECIMAL_SQL}, 1), '') AS DOUBLE)"


def severity_sql(col: str) -> str:
    """SQL: the severity class of a text column, truncated toward zero."""
    d = double_sql(col)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def timestamp_sql(col: str) -> str:
    """SQL: the timestamp a start-time text column denotes; null otherwise."""
    t = f"trim({col}, {_WHITE_SPACE_SQL})"
    clock = f"CASE WHEN length({t}) > 10 THEN substr({t}, 12, 8) ELSE '00:00:00' END"
    text = f"substr({t}, 1, 10) || ' ' || {clock} || '.' || rpad(substr({t}, 21, 6), 6, '0')"
    return f"(CASE WHEN regexp_full_match({t}, {_TIMESTAMP_SHAPE_SQL}) THEN TRY_CAST({text} AS TIMESTAMP) END)"


def text_sql(col: str) -> str:
    """SQL: a text column trimmed of plain spaces and lower-cased."""
    return f"lower(trim({col}, ' '))"


TIMESTAMP_OF_RAW_SQL = timestamp_sql("raw")
DOUBLE_OF_RAW_SQL = double_sql("raw")
SEVERITY_OF_RAW_SQL = severity_sql("raw")
TEXT_OF_RAW_SQL = text_sql("raw")

# The silver rows of the raw table.
SILVER_ROWS_SQL = f"""
SELECT ID, Start_Time, Start_Lat, Start_Lng, Severity, Description, City, State,
       CAST(year(Start_Time) AS INTEGER) AS year,
       CAST(month(Start_Time) AS INTEGER) AS month,
       CAST(day(Start_Time) AS INTEGER) AS day
FROM (
  SELECT ID, {timestamp_sql("Start_Time")} AS Start_Time,
         {double_sql("Start_Lat")} AS Start_Lat, {double_sql("Start_Lng")} AS Start_Lng,
         {severity_sql("Severity")} AS Severity, {text_sql("Description")} AS Description,
         {text_sql("City")} AS City, {text_sql("State")} AS State
  FROM accident_reports
) cleaned
"""

def with_silver(sql: str) -> str:
    """Prefix a query over ``silver`` with the silver rows as a named subquery."""
    return f"WITH silver AS ({SILVER_ROWS_SQL})\n{sql}"


# DuckDB SQL: the load batch (1, 2 or 3) of each raw row, by the ID hash.
BATCH_OF_ID_SQL = r"""
CASE WHEN CAST(('0x' || substr(md5('load-batch:42:' || ID), 1, 8)) AS BIGINT) % 10000 < 3300 THEN 1
     WHEN CAST(('0x' || substr(md5('load-batch:42:' || ID), 1, 8)) AS BIGINT) % 10000 < 6600 THEN 2
     ELSE 3 END
"""
