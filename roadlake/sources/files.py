"""CSV and plain Parquet readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options that keep text exactly: no trimming, quoting where needed, a quote within quotes doubled.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a headered CSV folder, values untrimmed and quoted where needed."""
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a headered CSV; with a schema the types are declared, else inferred.

    Values are not trimmed. An empty field may come back null. With a schema,
    the header must name the schema's columns. Files are split into many
    tasks unless ``multiline`` is set for exports whose quoted values hold
    line breaks, which makes each file one task.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)


def header_names(spark: SparkSession, path: str, multiline: bool = False) -> list[str]:
    """The column names in the first record of a CSV, exactly as they stand there; each column must have one."""
    options = {**CSV_READ_OPTIONS, "header": "false", "multiLine": str(multiline).lower()}
    first = spark.read.options(**options).csv(path).first()
    if first is None or None in first:
        raise ValueError(f"no header, or one with unnamed columns, in {path}")
    return list(first)


def write_mart(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet result table."""
    df.write.mode("overwrite").parquet(path)
