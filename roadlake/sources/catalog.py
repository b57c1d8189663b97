"""Publishing tables to the session's catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def prepare_database(spark: SparkSession, db: str, location: str | None = None,
                     drop_table: str | None = None) -> None:
    """Create the database when absent; drop ``drop_table`` in it only if asked.

    With a ``location``, tables saved from now on lie there, also in a database
    that was created elsewhere.
    """
    db = _checked(db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}" + (f" LOCATION '{location}'" if location else ""))
    if location:
        spark.sql(f"ALTER DATABASE {db} SET LOCATION '{location}'")
    if drop_table:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{_checked(drop_table)}")


def register_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame to SQL under a temporary view name."""
    df.createOrReplaceTempView(_checked(name))


def save_table(df: DataFrame, db: str, table: str) -> str:
    """Replace a managed, unpartitioned Parquet table; returns its qualified name.

    The rows go to a table of a new name first, which takes the old one's place
    when it is complete. A failed write leaves the old table as it was and no other
    table behind. Each write has a name and folder of its own, because tasks of a
    failed write can still leave files in its folder after the failure is reported. A process
    that is killed while it writes leaves a table ``<table>_incoming_<id>``. A stop while
    the names change leaves the old table under the name ``<table>_previous``; the
    next call gives it back its name before it writes.
    """
    spark, qualified = df.sparkSession, f"{_checked(db)}.{_checked(table)}"
    incoming, previous = f"{qualified}_incoming_{uuid.uuid4().hex[:12]}", f"{qualified}_previous"
    if spark.catalog.tableExists(previous) and not spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {previous} RENAME TO {qualified}")
    # The catalog knows the table before its rows come, so that dropping it also removes a half-written folder.
    spark.createDataFrame([], df.schema).write.format("parquet").saveAsTable(incoming)
    try:
        df.write.insertInto(incoming)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {incoming}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {incoming} RENAME TO {qualified}")
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    return qualified


def register_external(spark: SparkSession, db: str, table: str, path: str, schema: StructType,
                      by: Sequence[str]) -> str:
    """Name a Parquet tree partitioned ``by`` some columns in the catalog without copying it.

    An existing table of that name is dropped first (dropping an external table
    leaves its files); the partitions found under ``path`` are registered, so
    SQL filters on partition columns prune folders. Returns the qualified name.
    """
    qualified = f"{_checked(db)}.{_checked(table)}"
    if "'" in path:
        raise ValueError(f"path may not hold a quote: {path!r}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified
