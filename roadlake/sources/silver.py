"""Silver: cleaned rows in a folder tree by event year, month and day.

A rebuild writes one tree of all load dates. Load dates delivered later have trees
of their own, since load dates share event dates: replacing a delivery then touches no
other rows. Each of them has two places, of which a log names the one in
use. A new delivery is written to the other place and counts once the log names it, so a
delivery that breaks off changes nothing, and readers never see part of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roadlake.lake import Lake, as_date
from roadlake.schemas import DATE_PARTS, SILVER_COLUMNS, SILVER_SCHEMA

LOAD_DATE = "load_date"
_LOG_SCHEMA = "entry long, load_date date, place int"


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = DATE_PARTS) -> int:
    """Replace the whole tree under ``path`` with ``df`` partitioned by ``by``.

    The overwrite is static: the entire tree is replaced, never single dates,
    because load batches share event dates. Rows with null parts go to the
    default partition folder and read back with null parts. A rebalance on the
    partition columns lets each task write few, large files per date, and lets
    adaptive execution split a date holding a large share of all rows over
    several tasks. Returns the number of rows written, counted in the same pass.
    """
    observation = Observation("silver_write")
    # Counted after the shuffle, in the writing tasks, so a recomputed map task
    # cannot count its rows twice.
    counted = df.hint("rebalance", *by).observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )
    return int(observation.get["rows"])


def read_partitioned(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """Read a partitioned tree, or the part of it below ``glob``, with its partition columns.

    ``glob`` is relative to ``base``, for example ``'year=2021/*/*'``; the
    partition columns are recovered from the folder names as ints.
    """
    reader = spark.read.schema(SILVER_SCHEMA)
    if glob is None:
        return reader.parquet(base)
    return reader.option("basePath", base).parquet(f"{base}/{glob}")


def _log_entries(spark: SparkSession, lake: Lake) -> list[tuple[int, date | None, int | None]]:
    """(entry, load_date, place) in order; an entry without a load date marks a rebuild."""
    try:
        return sorted(spark.read.schema(_LOG_SCHEMA).json(lake.delivery_log).collect(), key=lambda e: e["entry"])
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _add_entry(spark: SparkSession, lake: Lake, load_date: date | None, place: int | None) -> None:
    entries = _log_entries(spark, lake)
    row = (entries[-1]["entry"] + 1 if entries else 0, load_date, place)
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").json(lake.delivery_log)


def _in_use(entries: list) -> tuple[bool, dict[date, int]]:
    """Whether a rebuilt tree counts, and the place in use of every load date delivered since."""
    rebuilt, places = not entries, {}
    for entry in entries:
        if entry["load_date"] is None:
            rebuilt, places = True, {}
        else:
            places[entry["load_date"]] = entry["place"]
    return rebuilt, places


def delivered_dates(spark: SparkSession, lake: Lake) -> list[date]:
    """The load dates delivered since the last rebuild, in order."""
    return sorted(_in_use(_log_entries(spark, lake))[1])


def rebuild(spark: SparkSession, lake: Lake, rows: DataFrame) -> int:
    """Replace silver with ``rows``, which carry their load date; earlier deliveries no longer count."""
    written = write_partitioned(rows, lake.silver)
    if _log_entries(spark, lake):
        _add_entry(spark, lake, None, None)
    return written


def deliver(spark: SparkSession, lake: Lake, load_date: date | str, rows: DataFrame) -> int:
    """Make ``rows`` all that silver holds of one load date, and return their number."""
    load_date, entries = as_date(load_date), _log_entries(spark, lake)
    if not entries and _exists(spark, lake.silver):
        _add_entry(spark, lake, None, None)
    used = [entry["place"] for entry in entries if entry["load_date"] == load_date]
    place = 1 - used[-1] if used else 0
    written = write_partitioned(rows, _delivery(lake, load_date, place))
    _add_entry(spark, lake, load_date, place)
    return written


def _delivery(lake: Lake, load_date: date, place: int) -> str:
    return f"{lake.deliveries}/{load_date.isoformat()}/{place}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(SILVER_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """All of silver: the rebuilt tree without load dates delivered again since, and every delivery in use."""
    rebuilt, places = _in_use(_log_entries(spark, lake))
    if not places:
        return read_partitioned(spark, lake.silver)
    trees = [read_partitioned(spark, _delivery(lake, d, place)) for d, place in sorted(places.items())]
    if rebuilt:
        tree = spark.read.schema(StructType([*SILVER_SCHEMA.fields, StructField(LOAD_DATE, DateType())])).parquet(lake.silver)
        replaced = F.coalesce(F.col(LOAD_DATE).isin(sorted(places)), F.lit(False))
        trees.append(tree.where(~replaced).select(*SILVER_COLUMNS))
    silver = trees[0]
    for tree in trees[1:]:
        silver = silver.union(tree)
    return silver


def folder_summary(tree: DataFrame, by: Sequence[str] = DATE_PARTS) -> DataFrame:
    """One row per partition folder: its partition values and rows it holds."""
    return tree.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
