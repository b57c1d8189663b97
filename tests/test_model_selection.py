"""Choosing, back-testing and explaining the severity model on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlake.lake import Lake
from roadlake.operators import severity_model as sm
from roadlake.plans import jobs


def frame_rows(spark, count=600):
    """Reports whose severity follows from their latitude, but for a few of no class."""
    rows = [
        (f"A-{i // 2}", float(i % 40), -float(i % 7), "ab"[i % 2], "x", 2019 + i % 3, 1 + i % 12, 1 + i % 28,
         10 if i % 97 == 0 else 2 + (i % 40 > 19))
        for i in range(count)
    ]
    return spark.createDataFrame(
        rows,
        "ID string, Start_Lat double, Start_Lng double, City string, State string, year int, month int, day int, Severity int",
    )


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(scratch)
    spark.createDataFrame([("a", 1), ("b", 1)], "City string, count long").write.parquet(lake.gold)
    return lake


def test_backtest_learns_from_earlier_years_only(spark, lake):
    frame = frame_rows(spark)
    rows = jobs.backtest_severity(spark, lake, frame).collect()
    assert [(r.year, r.train_rows, r.test_rows) for r in rows] == [(2020, 200, 200), (2021, 400, 200)]
    assert all(r.accuracy > 0.9 > r.baseline for r in rows)
    # Classes of the scored and later years change no prediction: with all of them wrong, none is right.
    later = frame.withColumn("Severity", F.when(F.col("year") == 2019, F.col("Severity")).otherwise(4))
    assert jobs.backtest_severity(spark, lake, later).first().accuracy == 0
    assert jobs.backtest_severity(spark, lake, frame.where("year = 2019")).count() == 0


def test_forests_fitted_together_equal_those_fitted_alone(spark):
    frame, sizes = frame_rows(spark), [(3, 2), (2, 3), (4, 1)]
    for size, model in zip(sizes, sm.fit_forests(frame, sizes)):
        (alone,) = sm.fit_forests(frame, [size])
        assert model.stages[-1].toDebugString.split("\n")[1:] == alone.stages[-1].toDebugString.split("\n")[1:]


def test_training_partitions_grow_slower_than_the_rows_but_stay_bounded():
    assert [sm.layout_partitions(rows) for rows in (0, 19_999, 20_000, 2_000_000)] == [1, 1, 2, 11]
    assert all(rows / sm.layout_partitions(rows) <= 500_000 for rows in (10**6, 10**8, 10**10))
