"""Landing, cleaning, publishing and ranking through real files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roadlake.lake import LOAD_DATES, Lake, new_lake
from roadlake.plans import jobs
from roadlake.plans.tables import raw_reports
from roadlake.schemas import SILVER_SCHEMA
from roadlake.sources import bronze, catalog, silver
from roadlake.sources.files import read_csv, write_csv


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*")) if os.path.basename(p).startswith("part-")]


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up rows for the test: padding, quotes, commas, tabs, non-ASCII letters.
    df = spark.createDataFrame(
        [("a", ' x, "y" ', "\tz", "Île"), ("b", None, "it's", "")], "k string, p string, q string, r string"
    )
    write_csv(df, f"{scratch}/csv", files=1)
    back = read_csv(spark, f"{scratch}/csv", df.schema).orderBy("k").collect()
    assert back[0] == ("a", ' x, "y" ', "\tz", "Île")
    assert back[1]["p"] is None and back[1]["q"] == "it's" and back[1]["r"] in ("", None)


def test_ingest_lands_three_files_and_replaces_only_its_date(spark, small, scratch):
    lake = Lake(scratch)
    raw = raw_reports(spark, small)
    r1 = jobs.ingest_batch(spark, raw, lake, 1)
    r2 = jobs.ingest_batch(spark, raw, lake, 2)
    again = jobs.ingest_batch(spark, raw, lake, 2)
    assert r1.source_rows == r2.source_rows == raw.count()
    assert again.rows == r2.rows
    for d in LOAD_DATES[:2]:
        assert len(_data_files(lake.dated(d))) == 3
    landed = bronze.read_bronze(spark, lake, with_load_date=True)
    by_date = {r["load_date"]: r["count"] for r in landed.groupBy("load_date").count().collect()}
    assert by_date == {LOAD_DATES[0]: r1.rows, LOAD_DATES[1]: r2.rows}
    assert bronze.finished_dates(spark, lake) == list(LOAD_DATES[:2])


def test_missing_or_unfinished_load_date_is_an_error(spark, small, scratch):
    lake = Lake(scratch)
    with pytest.raises(bronze.UnfinishedLoad):
        bronze.read_bronze(spark, lake, [dt.date(2025, 1, 9)]).collect()
    raw = raw_reports(spark, small)
    jobs.ingest_batch(spark, raw, lake, 1)
    bronze.write_manifest(spark, lake, LOAD_DATES[1], "started", None)
    spark.read.parquet(lake.dated(LOAD_DATES[0])).write.mode("overwrite").parquet(lake.dated(LOAD_DATES[1]))
    with pytest.raises(bronze.UnfinishedLoad):
        bronze.read_bronze(spark, lake, LOAD_DATES[:2])
    assert bronze.read_bronze(spark, lake).count() == bronze.read_bronze(spark, lake, LOAD_DATES[:1]).count()


def test_resume_after_a_stop_equals_one_clean_run(spark, small, scratch):
    raw = raw_reports(spark, small)
    clean = Lake(f"{scratch}/clean")
    jobs.resume_ingest(spark, raw, clean)
    stopped = Lake(f"{scratch}/stopped")
    jobs.ingest_batch(spark, raw, stopped, 1)
    bronze.write_manifest(spark, stopped, LOAD_DATES[1], "started", None)
    spark.read.parquet(stopped.dated(LOAD_DATES[0])).write.mode("overwrite").parquet(stopped.dated(LOAD_DATES[1]))
    assert bronze.finished_dates(spark, stopped) == [LOAD_DATES[0]]
    jobs.resume_ingest(spark, raw, stopped)
    jobs.resume_ingest(spark, raw, stopped)
    a = bronze.read_bronze(spark, clean, with_load_date=True)
    b = bronze.read_bronze(spark, stopped, with_load_date=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == raw.count()


def test_silver_tree_null_dates_and_rerun(spark, small, scratch):
    lake = Lake(scratch)
    raw = raw_reports(spark, small)
    for batch in (1, 2, 3):
        jobs.ingest_batch(spark, raw, lake, batch)
    n = jobs.build_silver(spark, lake)
    assert n == raw.count()
    tree = silver.read_partitioned(spark, lake.silver)
    nulls = tree.where(F.col("Start_Time").isNull())
    assert nulls.count() == nulls.where(F.col("year").isNull() & F.col("month").isNull() & F.col("day").isNull()).count()
    assert os.path.isdir(os.path.join(lake.silver, "year=__HIVE_DEFAULT_PARTITION__"))
    assert dict(tree.dtypes)["year"] == "int"
    jobs.build_silver(spark, lake, [LOAD_DATES[0]])
    only_first = silver.read_partitioned(spark, lake.silver).count()
    assert only_first == bronze.read_bronze(spark, lake, [LOAD_DATES[0]]).count()
    year_2021 = silver.read_partitioned(spark, lake.silver, "year=2021/*/*")
    assert year_2021.where(F.col("year") != 2021).count() == 0
    plan = year_2021.where(F.col("month") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_publish_and_rank(spark, small, scratch):
    lake = Lake(scratch)
    silver.write_partitioned(jobs.clean_reports(raw_reports(spark, small)), lake.silver)
    first = jobs.publish_silver(spark, lake, "roadlake_test_db", "silver_t", location=f"{scratch}/wh").collect()
    second = jobs.publish_silver(spark, lake, "roadlake_test_db", "silver_t", drop_first=True).collect()
    assert len(first) == raw_reports(spark, small).count()
    assert sorted(map(str, first)) == sorted(map(str, second))
    external = jobs.publish_silver(spark, lake, "roadlake_test_db", "silver_ext", external=True)
    assert sorted(map(str, external.collect())) == sorted(map(str, second))
    pruned = spark.sql("SELECT * FROM roadlake_test_db.silver_ext WHERE year = 2021")
    assert "PartitionFilters: [isnotnull(year" in pruned._jdf.queryExecution().executedPlan().toString()
    gold = jobs.top_cities(spark, lake)
    assert gold.count() == 20
    assert gold.columns == ["City", "count"]


def test_command_line_runs_the_flow(spark, small, scratch):
    from roadlake.cli import main

    export = f"{scratch}/export"
    write_csv(raw_reports(spark, small), export, files=2)
    lake = f"{scratch}/lake"
    for batch in ("1", "2", "3"):
        assert main(["ingest", "--lake", lake, "--export", export, "--batch", batch]) == 0
    assert main(["resume", "--lake", lake, "--export", export]) == 0
    assert main(["land", "--lake", lake, "--export", export, "--date", "2025-01-09", "--files", "0"]) == 0
    assert bronze.finished_dates(spark, Lake(lake))[-1] == dt.date(2025, 1, 9)
    assert bronze.read_bronze(spark, Lake(lake), ["2025-01-09"]).count() == raw_reports(spark, small).count()
    assert main(["silver", "--lake", lake]) == 0
    assert main(["gold", "--lake", lake]) == 0
    assert spark.read.parquet(Lake(lake).gold).count() == 20
    assert main(["marts", "--lake", lake, "--names", "geo_metrics", "weekday_hour_counts"]) == 0
    assert main(["publish", "--lake", lake, "--db", "roadlake_cli_db", "--table", "silver_cli", "--external"]) == 0
    assert main(["train", "--lake", lake]) == 0
    assert main(["evaluate", "--lake", lake]) == 0
    assert main(["report", "--lake", lake]) == 0
    assert spark.read.json(Lake(lake).metrics).count() == 1
    assert main(["dashboard", "--lake", lake]) == 0
    grid = jobs.dashboard(spark, Lake(lake)).collect()
    doc = spark.read.json(Lake(lake).metrics).first()
    assert sum(r["pred_1"] + r["pred_2"] + r["pred_3"] + r["pred_4"] for r in grid) == sum(
        c["count"] for c in doc["confusion_matrix"] if c["prediction"] in (1.0, 2.0, 3.0, 4.0)
    )
    assert {r["accuracy_pct"] for r in grid} == {f"{round(doc['accuracy'] * 100, 2):.2f}%"}
    assert main(["score", "--lake", lake, "--run-id", "run-a"]) == 0
    assert main(["score", "--lake", lake, "--run-id", "run-b"]) == 0
    stored = jobs.write_predictions(spark, Lake(lake), "run-a")
    from roadlake.operators import evaluation as ev

    per_run = {r["run_id"]: r["rows"] for r in ev.accuracy_by_run(ev.distinct_scored(stored)).collect()}
    assert set(per_run) == {"run-a", "run-b"} and per_run["run-a"] == per_run["run-b"] > 0
    places = spark.read.parquet(f"{lake}/marts/geo_metrics")
    assert places.agg(F.sum("count")).first()[0] == 2 * raw_reports(spark, small).count()


def test_refresh_twice_gives_the_same_lake(spark, small, scratch):
    export = f"{scratch}/export"
    write_csv(raw_reports(spark, small), export, files=2)
    lake = Lake(f"{scratch}/lake")

    def snapshot():
        gold = sorted(map(tuple, spark.read.parquet(lake.gold).collect()), key=str)
        bronze_rows = bronze.read_bronze(spark, lake, with_load_date=True).groupBy("load_date").count().collect()
        silver_rows = silver.read_partitioned(spark, lake.silver).count()
        table_rows = spark.table(f"{jobs.DATABASE}.{jobs.TABLE}").count()
        doc = spark.read.json(lake.metrics).columns
        return gold, sorted(map(tuple, bronze_rows)), silver_rows, table_rows, sorted(doc)

    first_gold = jobs.refresh_lake(spark, export, lake).collect()
    first = snapshot()
    jobs.refresh_lake(spark, export, lake)
    assert snapshot() == first
    assert len(first_gold) == 20 and first[2] == first[3] == raw_reports(spark, small).count()


def test_failures_propagate(spark, scratch):
    from roadlake.functions.naming import ColumnNameCollision

    with pytest.raises(AnalysisException):
        jobs.publish_silver(spark, Lake(f"{scratch}/empty"), "roadlake_fail_db", "silver_t")
    # Made-up column names for the test: two names that land as the same name.
    clashing = spark.createDataFrame([("A-1", 1, 2)], "ID string, `Wind Speed` int, wind_speed int")
    with pytest.raises(ColumnNameCollision):
        jobs.ingest_batch(spark, clashing, Lake(f"{scratch}/clash"), 1)


def test_files_of_several_batches_grow_in_number(spark, small, scratch):
    sizes = {"advisoryPartitionSizeInBytes": "10k", "coalescePartitions.minPartitionSize": "1k"}
    for name, size in sizes.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", size)
    try:
        jobs.ingest_batches(spark, raw_reports(spark, small), Lake(scratch), [1])
    finally:
        for name in sizes:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    assert len(_data_files(Lake(scratch).dated("2025-01-01"))) > 3


@pytest.mark.parametrize("rows, files", [(1000, 3), (1000, 1), (1000, 5), (3, 3), (0, 3)])
def test_fixed_number_of_files(spark, scratch, rows, files):
    batch = spark.range(0, rows, 1, 4 if rows > 3 else 1).selectExpr("id", "id % 7 AS repeated", "CAST(NULL AS string) AS empty")
    for _ in range(2):
        bronze.write_dated_batch(batch, f"{scratch}/load", files)
    landed = spark.read.parquet(f"{scratch}/load")
    assert landed.dtypes == batch.dtypes and sorted(landed.collect(), key=str) == sorted(batch.collect(), key=str)
    sizes = [spark.read.parquet(file).count() for file in _data_files(f"{scratch}/load")]
    assert len(sizes) == (files if rows else 1) and max(sizes) - min(sizes) <= 4


def test_landing_keeps_a_column_named_like_the_file_number(spark, scratch):
    batch = spark.range(10).selectExpr("id", "id * 2 AS _File", "'x' AS _file_")
    bronze.write_dated_batch(batch, f"{scratch}/load")
    landed = spark.read.parquet(f"{scratch}/load")
    assert landed.dtypes == batch.dtypes and sorted(landed.collect()) == batch.collect()


def test_a_fixed_number_of_files_shuffles_no_rows(spark, small):
    dealt = bronze.dealt(raw_reports(spark, small), 3)
    assert "Exchange" not in dealt._jdf.queryExecution().executedPlan().toString()


def test_failed_publish_keeps_the_old_table(spark, scratch):
    catalog.prepare_database(spark, "kept_db", location=f"{scratch}/wh")
    name = catalog.save_table(spark.range(3), "kept_db", "kept")
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        catalog.save_table(broken, "kept_db", "kept")
    assert spark.table(name).count() == 3
    assert spark.table(catalog.save_table(spark.range(7), "kept_db", "kept")).count() == 7


def test_undated_silver_reads_back_with_int_date_parts(spark):
    lake = new_lake(spark, "undated")
    rows = spark.createDataFrame([("A-1",)], "ID string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "ID" else F.col("ID") for f in SILVER_SCHEMA.fields]
    )
    silver.write_partitioned(rows, lake.silver)
    found = silver.read_partitioned(spark, lake.silver)
    assert found.schema == SILVER_SCHEMA
    assert found.select("ID", "year", "month", "day").collect() == [("A-1", None, None, None)]
