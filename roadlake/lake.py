"""Lake layout and working folders.

A ``Lake`` names every layer under one root URI, so each stage reads exactly
what the previous stage wrote. Working folders live in the folder the cluster
shares for checkpoints (``spark.checkpoint.dir``), never on one machine's disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Load dates of the three raw-export batches, batch 1 first.
LOAD_DATES = (date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 3))


def as_date(value: date | str) -> date:
    """A load date from a date or ISO text."""
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def load_date_of(batch: int) -> date:
    """The load date of batch 1, 2 or 3."""
    if not 1 <= batch <= len(LOAD_DATES):
        raise ValueError(f"batch must be 1..{len(LOAD_DATES)}, got {batch}")
    return LOAD_DATES[batch - 1]


@dataclass(frozen=True)
class Lake:
    """Paths of every layer under one root."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/accident_reports"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def manifests(self) -> str:
        return f"{self.root}/bronze/_manifests"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/silver_deliveries"

    @property
    def delivery_log(self) -> str:
        return f"{self.root}/silver_deliveries/_log"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/top_cities"

    @property
    def model(self) -> str:
        return f"{self.root}/models/severity"

    @property
    def tuned_model(self) -> str:
        return f"{self.root}/models/severity_tuned"

    @property
    def checked(self) -> str:
        return f"{self.root}/checked/accident_reports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/accident_reports"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics/severity"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions/severity"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    def dated(self, load_date: date | str) -> str:
        d = as_date(load_date)
        return f"{self.bronze}/{d.year:04d}/{d.month:02d}/{d.day:02d}"

    def manifest(self, load_date: date | str) -> str:
        return f"{self.manifests}/{as_date(load_date).isoformat()}"


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and working tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return configured.rstrip("/")


def reliable_checkpoints(spark: SparkSession) -> None:
    """Point reliable DataFrame checkpoints at the session's shared folder.

    ``DataFrame.checkpoint()`` writes under the SparkContext's checkpoint
    folder; when only the session names one, the context is given it.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/roadlake/{purpose}-{uuid.uuid4().hex[:12]}"


def new_lake(spark: SparkSession, purpose: str) -> Lake:
    """A lake rooted in a fresh working folder under the shared folder."""
    return Lake(new_workspace(spark, purpose))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and read back from the cluster's shared folder.

    For tables that several steps read: later steps neither repeat the work nor
    depend on the executors that did it.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
