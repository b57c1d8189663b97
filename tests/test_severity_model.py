"""The severity forest: quality, holdout hygiene, reload and scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadlake.lake import Lake
from roadlake.operators import evaluation as ev
from roadlake.operators import severity_model as sm
from roadlake.plans import jobs
from roadlake.plans.tables import silver_rows
from roadlake.sources import silver


@pytest.fixture(scope="module")
def trained(spark, medium):
    import tempfile

    lake = Lake(tempfile.mkdtemp(prefix="roadlake-model-"))
    silver.write_partitioned(silver_rows(spark, medium), lake.silver)
    jobs.top_cities(spark, lake)
    result = jobs.train_severity(spark, lake)
    return lake, result


def test_beats_majority_class(spark, trained):
    _, result = trained
    holdout = result.holdout
    shares = holdout.groupBy("Severity").count().orderBy(F.col("count").desc()).first()["count"] / holdout.count()
    assert result.accuracy > shares


def test_no_training_id_in_holdout(spark, trained):
    lake, result = trained
    train_ids = sm.side(jobs.lake_training_frame(spark, lake), "train").select("ID")
    assert result.holdout.join(train_ids, "ID", "left_semi").count() == 0


def test_reload_scores_the_same(spark, trained):
    lake, result = trained
    again = jobs.holdout_predictions(spark.newSession(), lake, sm.load_model(lake.model))
    a = result.holdout.groupBy("ID", "prediction").count()
    b = again.groupBy("ID", "prediction").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_categories_stay_categorical(trained):
    lake, _ = trained
    forest = sm.load_model(lake.model).stages[-1]
    assert forest.getNumTrees == 50 and forest.numClasses == 5
    assert forest.toDebugString.count("in {") > 0


def test_evaluation_laws(spark, trained):
    lake, result = trained
    cells = jobs.evaluate_severity(spark, lake).collect()
    total = sum(r["count"] for r in cells)
    assert total == result.holdout.count()
    diag = sum(r["count"] for r in cells if r["prediction"] == r["Severity"])
    assert all(math.isclose(r["accuracy"], diag / total) for r in cells)
    keys = [(r["Severity"], r["prediction"]) for r in cells]
    assert keys == sorted(keys)
    doc = jobs.metrics_report(spark, lake).first()
    assert abs(doc["accuracy"] - diag / total) <= 0.0001
    assert [(c["Severity"], c["prediction"], c["count"]) for c in doc["confusion_matrix"]] == [
        (r["Severity"], r["prediction"], r["count"]) for r in cells
    ]


def test_scoring_probabilities(spark, trained):
    lake, _ = trained
    scored = jobs.score_reports(
        spark, silver.read_partitioned(spark, lake.silver), spark.read.parquet(lake.gold), sm.load_model(lake.model)
    ).collect()
    assert scored
    for r in scored:
        assert len(r["probability"]) == 5
        assert abs(sum(r["probability"]) - 1) < 1e-9
        best = max(r["probability"])
        assert r["prediction"] == float(r["probability"].index(best))


def test_out_of_range_labels_do_not_break_the_fit(spark):
    rows = [(f"A-{i}", 40.0 + i % 7, -80.0 - i % 5, "a" if i % 2 else "b", "s", 2020, 1 + i % 12, 1 + i % 28,
             [1, 2, 3, 4, -1, 10][i % 6]) for i in range(300)]
    frame = spark.createDataFrame(
        rows, "ID string, Start_Lat double, Start_Lng double, City string, State string, year int, month int, day int, Severity int"
    )
    model = sm.fit_pipeline(frame, num_trees=5)
    assert model.stages[-1].numClasses == 5
    assert model.transform(frame).count() == 300
    assert ev.accuracy(model.transform(frame)).first()["accuracy"] is not None


def test_stable_layout_keeps_rows_and_ignores_input_layout(spark):
    # Made-up rows for the test: a heavy group of identical copies beside distinct rows.
    rows = [("A-1", 1.0)] * 2500 + [(f"A-{i}", float(i)) for i in range(2, 400)] + [("A-2", 2.0)] * 3
    df = spark.createDataFrame(rows, "ID string, v double")
    a = sm.stable_layout(df.repartition(7), 5, chunk=100)
    b = sm.stable_layout(df.coalesce(1), 5, chunk=100)
    parts_a = a.rdd.glom().map(lambda p: [tuple(r) for r in p]).collect()
    parts_b = b.rdd.glom().map(lambda p: [tuple(r) for r in p]).collect()
    assert parts_a == parts_b
    assert sorted(r for p in parts_a for r in p) == sorted(rows)
    assert max(len(p) for p in parts_a) < len(rows) * 0.6


def test_same_rows_give_the_same_forest(spark, trained):
    lake, _ = trained
    frame = jobs.lake_training_frame(spark, lake)
    train = sm.side(frame, "train")
    test = sm.side(frame, "test")
    first = sm.fit_pipeline(train.repartition(3), num_trees=10, partitions=4)
    second = sm.fit_pipeline(train.coalesce(1), num_trees=10, partitions=4)
    a = sm.predict(first, test).select("ID", "prediction", "probability").collect()
    b = sm.predict(second, test).select("ID", "prediction", "probability").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
