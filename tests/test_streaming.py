"""Streams stop and restart from their checkpoints without loss or double counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlake.operators import evaluation as ev
from roadlake.operators import marts
from roadlake.operators.cleaning import clean_reports
from roadlake.plans.tables import raw_reports
from roadlake.streaming import jobs as streams


def _arrive(df, folder, pieces):
    for i in pieces:
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def _pieces(df, n=4):
    return df.withColumn("_piece", F.abs(F.xxhash64("ID")) % n)


def test_silver_and_counts_survive_restart(spark, small, scratch):
    raw = raw_reports(spark, small)
    src, pieces = f"{scratch}/in", _pieces(raw)
    schema = raw.schema
    silver_path, counts_path, daily_path, top_path = (f"{scratch}/{n}" for n in ("silver", "cities", "daily", "top"))

    def drain():
        stream = lambda: streams.arriving(spark, src, schema, 1)
        streams.run(streams.stream_silver(stream(), silver_path, f"{scratch}/ck-silver"))
        streams.run(streams.stream_city_counts(stream(), counts_path, f"{scratch}/ck-cities"))
        streams.run(streams.stream_daily_counts(stream(), daily_path, f"{scratch}/ck-daily"))
        streams.run(streams.stream_top_cities(stream(), top_path, f"{scratch}/ck-top"))

    _arrive(pieces, src, [0, 1])
    drain()
    drain()
    _arrive(pieces, src, [2, 3])
    drain()

    expected = clean_reports(raw)
    got = spark.read.parquet(silver_path).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    exact = marts.city_counts(expected)
    published = spark.read.parquet(counts_path)
    assert published.exceptAll(exact).count() == 0 and exact.exceptAll(published).count() == 0
    daily = spark.read.parquet(daily_path)
    assert daily.exceptAll(marts.time_metrics(expected)).count() == 0
    top = spark.read.parquet(top_path)
    assert sorted(map(tuple, top.collect()), key=str) == sorted(map(tuple, marts.top_cities(expected).collect()), key=str)


def test_confusion_counts_each_id_once(spark, small, scratch):
    scored = spark.read.parquet(f"{small}/severity_predictions.parquet")
    # A retried write: the same rows arrive again in a later file.
    src = f"{scratch}/in"
    scored.write.mode("append").parquet(src)
    stream = lambda: streams.arriving(spark, src, scored.schema, 1)
    streams.run(streams.stream_confusion_by_run(stream(), f"{scratch}/out", f"{scratch}/ck"))
    scored.write.mode("append").parquet(src)
    streams.run(streams.stream_confusion_by_run(stream(), f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/out").collect()
    exact = ev.confusion_counts(ev.distinct_scored(scored), by=["run_id"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, exact), key=str)


def test_continuous_trigger_keeps_running(spark, small, scratch):
    raw = raw_reports(spark, small)
    src = f"{scratch}/in"
    raw.limit(100).write.mode("append").parquet(src)
    query = streams.stream_city_counts(
        streams.arriving(spark, src, raw.schema, 1), f"{scratch}/out", f"{scratch}/ck", continuous=True, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        first = sum(r["count"] for r in spark.read.parquet(f"{scratch}/out").collect())
        raw.limit(100).write.mode("append").parquet(src)
        query.processAllAvailable()
        second = sum(r["count"] for r in spark.read.parquet(f"{scratch}/out").collect())
    finally:
        query.stop()
    assert (first, second) == (100, 200)


def test_a_micro_batch_writes_one_file_for_a_small_date(spark, scratch):
    columns = ["ID", "Start_Time", "Start_Lat", "Start_Lng", "Severity", "Description", "City", "State"]
    reports = spark.createDataFrame(
        [(f"A-{i}", "2021-03-04 05:06:07", "1.5", "2.5", "2", "made up", "Town", "TX") for i in range(40)],
        ", ".join(f"{c} string" for c in columns),
    )
    reports.repartition(4).write.parquet(f"{scratch}/in")
    streams.run(streams.stream_silver(streams.arriving(spark, f"{scratch}/in", reports.schema),
                                      f"{scratch}/silver", f"{scratch}/ck"))
    silver = spark.read.parquet(f"{scratch}/silver")
    assert silver.count() == 40 and silver.select("ID").distinct().count() == 40
    assert len(silver.inputFiles()) == 1
