"""Cutting a table into shares: load batches and train/holdout sides.

With a key, a row's share is a hash of its key text (see
``roadlake.functions.buckets``): reproducible on every run and partitioning,
and each share is one filter over the same scan, with no shuffle. Without a
key, Spark's ``randomSplit`` is used, which is reproducible only for the same
input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.buckets import (
    BATCH_SALT,
    BATCH_WEIGHTS,
    HOLDOUT_SALT,
    HOLDOUT_WEIGHTS,
    keyed_bucket,
)


def split_by_key(df: DataFrame, weights: Sequence[float], salt: str, key: str | None, seed: int) -> list[DataFrame]:
    """One DataFrame per share: keyed filters, or randomSplit without a key."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    share = keyed_bucket(key, weights, salt)
    return [df.where(share == F.lit(i)) for i in range(1, len(weights) + 1)]


def split_batches(df: DataFrame, weights: Sequence[float] = BATCH_WEIGHTS, seed: int = 42,
                  key: str | None = "ID") -> list[DataFrame]:
    """The load batches of a raw table, batch 1 first."""
    return split_by_key(df, weights, BATCH_SALT if seed == 42 else f"load-batch:{seed}", key, seed)


def split_train_test(df: DataFrame, weights: Sequence[float] = HOLDOUT_WEIGHTS, seed: int = 42,
                     key: str | None = "ID") -> list[DataFrame]:
    """The training and holdout sides of a model input table."""
    return split_by_key(df, weights, HOLDOUT_SALT if seed == 42 else f"holdout:{seed}", key, seed)
