"""Bronze: the raw export landed in dated load folders ``YYYY/MM/DD``.

Writing a load date replaces that folder only. A manifest per load date marks
the folder finished; it is cleared before the folder is rewritten and written
again only after the data write has committed, so a stopped run never leaves a
half-written folder that readers or a restart would take as finished.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlake.lake import Lake, as_date, new_workspace

FILES_PER_LOAD = 3

# Recovers the load date from a bronze data file path .../YYYY/MM/DD/part-...
DATED_FILE = r"/(\d{4})/(\d{2})/(\d{2})/[^/]+$"


# While this is on, Spark joins tables of one partition each into one partition.
_JOINED_PARTITIONS = "spark.sql.unionOutputPartitioning"


@contextmanager
def _separate_partitions(spark: SparkSession) -> Iterator[None]:
    """Keep the partitions of united tables apart."""
    before = spark.conf.get(_JOINED_PARTITIONS)
    spark.conf.set(_JOINED_PARTITIONS, "false")
    try:
        yield
    finally:
        spark.conf.set(_JOINED_PARTITIONS, before)


def dealt(df: DataFrame, files: int) -> DataFrame:
    """The same rows, dealt evenly to ``files`` partitions.

    A shuffle would send whole rows. The rows are stored by columns instead, in the
    cluster's shared folder, which leaves each partition about a quarter to read.
    """
    path = new_workspace(df.sparkSession, "load-files")
    file = "_file"
    while file in {name.lower() for name in df.columns}:
        file += "_"
    numbered = df.withColumn(file, F.monotonically_increasing_id() % files)
    numbered.write.option("compression", "zstd").partitionBy(file).parquet(path)
    stored = df.sparkSession.read.schema(numbered.schema).parquet(path)
    parts = [stored.where(F.col(file) == number).coalesce(1).drop(file) for number in range(files)]
    return reduce(DataFrame.union, parts)


def write_dated_batch(df: DataFrame, path: str, files: int | None = FILES_PER_LOAD,
                      observation: Observation | None = None) -> None:
    """Replace one load-date folder with evenly filled Parquet files.

    ``files`` fixes the number of files (3 by default, as the landing layout
    expects); the rows then pass through ``spark.checkpoint.dir``. For very large loads pass ``None``: the rows are then rebalanced
    into files of the adaptive advisory size, so no single task writes a
    multi-terabyte file. An ``observation`` counts the rows written, in the
    writing tasks.
    """
    out = df.hint("rebalance") if files is None else dealt(df, files)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    with _separate_partitions(df.sparkSession):
        out.write.mode("overwrite").parquet(path)


def write_manifest(spark: SparkSession, lake: Lake, load_date: date | str, status: str, rows: int | None) -> None:
    """Record the state of a load folder: 'started' or 'finished' with its rows."""
    d = as_date(load_date)
    record = spark.createDataFrame(
        [(d, status, rows)], "load_date date, status string, rows bigint"
    )
    record.coalesce(1).write.mode("overwrite").json(lake.manifest(d))


class UnfinishedLoad(FileNotFoundError):
    """A requested load date has no completely written folder."""


def finished_dates(spark: SparkSession, lake: Lake) -> list[date]:
    """Load dates whose folders were completely written, oldest first."""
    try:
        manifests = spark.read.schema("load_date date, status string, rows bigint").json(
            f"{lake.manifests}/*"
        )
        rows = manifests.where(F.col("status") == "finished").select("load_date").distinct().collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(r["load_date"] for r in rows)


def read_bronze(spark: SparkSession, lake: Lake, load_dates: Iterable[date | str] | None = None,
                with_load_date: bool = False) -> DataFrame:
    """Read the given load dates (all finished ones by default) as one table.

    Only completely written folders are read: naming a load date that is
    missing or still being written is an error. With ``with_load_date`` each
    row carries the date of the folder holding it, taken from the file path in
    the same scan.
    """
    finished = finished_dates(spark, lake)
    dates = [as_date(d) for d in load_dates] if load_dates is not None else finished
    if not dates:
        raise UnfinishedLoad(f"no finished bronze load under {lake.bronze}")
    unfinished = sorted(set(dates) - set(finished))
    if unfinished:
        raise UnfinishedLoad(f"bronze load dates not finished: {', '.join(map(str, unfinished))}")
    df = spark.read.parquet(*[lake.dated(d) for d in dates])
    if not with_load_date:
        return df
    path = F.col("_metadata.file_path")
    load_date = F.make_date(
        F.regexp_extract(path, DATED_FILE, 1).cast("int"),
        F.regexp_extract(path, DATED_FILE, 2).cast("int"),
        F.regexp_extract(path, DATED_FILE, 3).cast("int"),
    )
    return df.select(load_date.alias("load_date"), *df.columns)
