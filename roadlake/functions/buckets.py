"""Reproducible keyed splits.

A row's share is decided by a hash of its key text alone, so the assignment is
the same on every run, partitioning and row order, and unchanged when other
rows come or go. The hash is the first 8 hex digits of md5(salt ':' key),
reduced modulo 10,000 and compared with the cumulative weights. Different
purposes use different salts, so their splits are independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.columns import as_column

RESOLUTION = 10_000

# Load batches 1, 2, 3 of the raw export and their shares.
BATCH_WEIGHTS = (0.33, 0.33, 0.34)
BATCH_SALT = "load-batch:42"

# Train and holdout shares of the model input.
HOLDOUT_WEIGHTS = (0.8, 0.2)
HOLDOUT_SALT = "holdout:42"
SIDES = ("train", "test")


def bucket_point(key: Column | str, salt: str) -> Column:
    """A point in [0, 10000) derived from the key text and a salt."""
    digest = F.md5(F.concat(F.lit(salt + ":"), as_column(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % RESOLUTION


def cumulative_bounds(weights: Sequence[float]) -> list[int]:
    """Upper bounds of each share on the 0..10000 scale."""
    if not weights or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and non-empty")
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w
        bounds.append(round(RESOLUTION * acc / total))
    bounds[-1] = RESOLUTION
    return bounds


def keyed_bucket(key: Column | str, weights: Sequence[float], salt: str) -> Column:
    """The 1-based share a key falls in; a null key raises an error."""
    key = as_column(key)
    point = bucket_point(key, salt)
    bounds = cumulative_bounds(weights)
    expr = F.when(point < bounds[0], F.lit(1))
    for i, bound in enumerate(bounds[1:], start=2):
        expr = expr.when(point < bound, F.lit(i))
    return F.when(key.isNull(), F.raise_error(F.lit("null split key"))).otherwise(expr)


def load_batch(key: Column | str) -> Column:
    """Load batch 1, 2 or 3 of a raw report, by its ID."""
    return keyed_bucket(key, BATCH_WEIGHTS, BATCH_SALT)


def holdout_side(key: Column | str) -> Column:
    """'train' or 'test' for a model input row, by its report ID."""
    bucket = keyed_bucket(key, HOLDOUT_WEIGHTS, HOLDOUT_SALT)
    return F.when(bucket == 1, F.lit(SIDES[0])).otherwise(F.lit(SIDES[1]))
