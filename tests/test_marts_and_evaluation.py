"""Counting, ranking, joining and evaluating on small rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadlake.operators import evaluation as ev
from roadlake.operators import marts
from roadlake.operators import severity_model as sm


def test_top_k_ties_and_null_last(spark):
    counts = spark.createDataFrame([("z", 3), (None, 2), ("b", 2), ("a", 2)], "City string, count long")
    got = [r["City"] for r in marts.top_k(counts, 3, ties=["City"]).collect()]
    assert got == ["z", "a", "b"]


def test_null_city_is_a_group_and_can_rank(spark):
    silver = spark.createDataFrame([(None,), (None,), ("a",)], "City string")
    got = {r["City"]: r["count"] for r in marts.top_cities(silver, k=1).collect()}
    assert got == {None: 2}


def test_restrict_to_keys_semi_join(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, City string")
    keys = spark.createDataFrame([("a",), (None,), ("a",)], "City string")
    got = sorted(r["id"] for r in marts.restrict_to_keys(rows, keys).collect())
    assert got == [1, 2]
    assert marts.restrict_to_keys(rows, keys).columns == ["id", "City"]


def test_drop_incomplete(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (2, float("nan"), "x"), (3, 1.0, ""), (4, float("inf"), "y")],
        "id int, v double, s string",
    )
    got = sorted(r["id"] for r in sm.drop_incomplete(df, ["v", "s"]).collect())
    assert got == [3, 4]


def _pairs(spark):
    return spark.createDataFrame(
        [("r", str(i), a, float(p)) for i, (a, p) in enumerate([(1, 1), (1, 2), (2, 2), (2, 2), (3, 2)])],
        "run_id string, ID string, Severity int, prediction double",
    )


def test_confusion_and_accuracy(spark):
    scored = _pairs(spark)
    cells = {(r[0], r[1]): r[2] for r in ev.confusion_counts(scored).collect()}
    assert cells == {(1, 1.0): 1, (1, 2.0): 1, (2, 2.0): 2, (3, 2.0): 1}
    assert math.isclose(ev.accuracy(scored).first()["accuracy"], 0.6)


def test_pivot(spark):
    grid = ev.confusion_pivot(ev.confusion_counts(_pairs(spark)), classes=(1, 2))
    got = {r["Severity"]: (r["pred_1"], r["pred_2"]) for r in grid.collect()}
    assert got == {1: (1, 1), 2: (0, 2), 3: (0, 1)}


def test_empty_document(spark):
    empty = _pairs(spark).where(F.lit(False))
    doc = ev.metrics_document(ev.confusion_counts(empty)).collect()
    assert len(doc) == 1 and doc[0]["accuracy"] is None and doc[0]["confusion_matrix"] == []
    assert ev.accuracy(empty).first()["accuracy"] is None


def test_document_sorted_and_rounded(spark):
    doc = ev.metrics_document(ev.confusion_counts(_pairs(spark))).first()
    assert doc["accuracy"] == 0.6
    assert [(c["Severity"], c["prediction"]) for c in doc["confusion_matrix"]] == [
        (1, 1.0), (1, 2.0), (2, 2.0), (3, 2.0)
    ]


def test_duplicates_count_once(spark):
    scored = _pairs(spark)
    doubled = scored.unionByName(scored)
    assert ev.distinct_scored(doubled).count() == scored.count()


def test_majority_ties_to_smaller_class(spark):
    scored = spark.createDataFrame(
        [("r", "1", 2, 1.0), ("r", "2", 1, 1.0), ("q", "3", None, 1.0)],
        "run_id string, ID string, Severity int, prediction double",
    )
    got = {r["run_id"]: (r["majority"], r["share"]) for r in ev.majority_baseline(scored).collect()}
    assert got == {"r": (1, 0.5)}


def test_accuracy_matches_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    scored = _pairs(spark).withColumn("label", F.col("Severity").cast("double"))
    mllib = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    assert math.isclose(mllib.evaluate(scored), ev.accuracy(_pairs(spark)).first()["accuracy"])


def test_category_indexes_match_string_indexer(spark):
    frame = spark.createDataFrame(
        [("z", "s"), ("z", "s"), ("b", "t"), ("a", "t"), ("c", "s")], "City string, State string"
    )
    got = {(r["column"], r["value"]): r["index"] for r in sm.category_indexes(frame).collect()}
    model = sm.indexer().fit(frame)
    for column, labels in zip(["City", "State"], model.labelsArray):
        for i, label in enumerate(labels):
            assert got[(column, label)] == float(i)
        assert got[(column, None)] == float(len(labels))
    assert [got[("City", v)] for v in ("z", "a", "b", "c")] == [0.0, 1.0, 2.0, 3.0]


def test_unseen_and_null_share_the_extra_index(spark):
    fit_on = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "City string").withColumn("State", F.lit("s"))
    apply_to = spark.createDataFrame([("z",), ("a",), ("b",), ("new",), (None,)], "City string").withColumn(
        "State", F.lit("s")
    )
    model = sm.indexer().fit(fit_on)
    got = [r["City_index"] for r in model.transform(apply_to).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_duplicate_reports_against_brute_force(spark):
    from collections import Counter

    from roadlake.operators.quality import duplicate_reports

    rows = [("A-1", "x", None), ("A-1", "x", None), ("A-1", "y", None), ("A-2", "x", ""), ("A-2", "x", None),
            ("A-3", None, None), ("A-3", None, None), ("A-3", None, None)]
    raw = spark.createDataFrame(rows, "ID string, v string, w string")
    got = {r["batch"]: (r["rows"], r["repeated_rows"], r["shared_ids"])
           for r in duplicate_reports(raw, (F.col("ID") == "A-3").cast("int")).collect()}
    lines = Counter(rows)
    expected = {}
    for b, ids in ((0, {"A-1", "A-2"}), (1, {"A-3"})):
        mine = {k: v for k, v in lines.items() if k[0] in ids}
        total = sum(mine.values())
        shared = sum(1 for i in ids if sum(1 for k in mine if k[0] == i) >= 2)
        expected[b] = (total, total - len(mine), shared)
    assert got == expected


def test_only_key_lists_known_to_be_small_are_broadcast(spark):
    rows = spark.range(100).selectExpr("CAST(id % 10 AS STRING) AS City", "id")
    keys = spark.range(5).selectExpr("CAST(id AS STRING) AS City")
    few, any_size = marts.restrict_to_keys(rows, keys, few=True), marts.restrict_to_keys(rows, keys)
    hints = [df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast") for df in (few, any_size)]
    assert hints == [1, 0]
    assert few.count() == any_size.count() == 50
