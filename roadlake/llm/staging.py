"""Intermediate tables that several steps read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadlake.lake import new_workspace


#: Rows and bytes that Python workers get at a time while whole texts or blocks pass through them.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers less at a time, which bounds their memory and that of the buffers to them."""
    before = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    for name, limit in BATCH_LIMITS.items():
        spark.conf.set(name, limit)
    try:
        yield
    finally:
        for name, limit in before.items():
            spark.conf.set(name, limit)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and read back from the cluster's shared folder.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = new_workspace(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
