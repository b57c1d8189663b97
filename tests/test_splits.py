"""Keyed splits: complete, disjoint, reproducible and near their weights."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadlake.functions.buckets import cumulative_bounds, holdout_side, load_batch


def _ids(spark, n=20000):
    return spark.range(n).select(F.concat(F.lit("A-"), F.col("id").cast("string")).alias("ID"))


def test_batches_near_weights_and_complete(spark):
    ids = _ids(spark)
    shares = {r["b"]: r["count"] / 20000 for r in ids.groupBy(load_batch("ID").alias("b")).count().collect()}
    assert set(shares) == {1, 2, 3}
    for b, w in zip((1, 2, 3), (0.33, 0.33, 0.34)):
        assert abs(shares[b] - w) < 0.02


def test_assignment_ignores_partitioning_and_other_rows(spark):
    ids = _ids(spark, 5000)
    a = {r["ID"]: r["b"] for r in ids.repartition(7).select("ID", load_batch("ID").alias("b")).collect()}
    b = {r["ID"]: r["b"] for r in ids.where(F.col("ID").endswith("1")).coalesce(1).select("ID", load_batch("ID").alias("b")).collect()}
    assert all(a[k] == v for k, v in b.items())


def test_holdout_independent_of_batches(spark):
    ids = _ids(spark)
    rows = ids.select(load_batch("ID").alias("b"), holdout_side("ID").alias("s"))
    for r in rows.groupBy("b").agg(F.avg((F.col("s") == "test").cast("double")).alias("t")).collect():
        assert abs(r["t"] - 0.2) < 0.03


def test_null_key_is_rejected(spark):
    df = spark.createDataFrame([(None,)], "ID string")
    with pytest.raises(PySparkException):
        df.select(load_batch("ID")).collect()


def test_bounds():
    assert cumulative_bounds((0.33, 0.33, 0.34)) == [3300, 6600, 10000]
    assert cumulative_bounds((0.8, 0.2)) == [8000, 10000]


def test_split_operators_are_disjoint_and_complete(spark):
    from roadlake.operators.splits import split_batches, split_train_test

    ids = _ids(spark, 3000).repartition(5)
    parts = split_batches(ids)
    seen = [set(r["ID"] for r in p.collect()) for p in parts]
    assert sum(len(s) for s in seen) == 3000 and len(set().union(*seen)) == 3000
    train, test = split_train_test(ids)
    assert train.count() + test.count() == 3000
    assert train.join(test, "ID").count() == 0
    keyless = split_batches(ids, key=None)
    assert sum(p.count() for p in keyless) == 3000
