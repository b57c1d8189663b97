"""Exports with undeclared columns, repeated deliveries and publishes that break off."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlake.functions.buckets import load_batch
from roadlake.functions.naming import ColumnNameCollision
from roadlake.lake import LOAD_DATES, Lake
from roadlake.operators.cleaning import clean_reports
from roadlake.plans import jobs
from roadlake.plans.tables import raw_reports
from roadlake.sources import bronze, catalog, silver
from roadlake.sources.files import write_csv


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_undeclared_columns_land_with_line_breaks(spark, scratch):
    # Made-up export: units in the header, an unknown column, text with quotes, commas and line breaks.
    rows = [(f"A-{i}", f' {i}, "x"\nline {i}\n', i / 4, None if i % 3 else "a\n\nb") for i in range(60)]
    export = spark.createDataFrame(rows, "ID string, Description string, `Distance(mi)` double, `Road/Lane Note(s)` string")
    write_csv(export, f"{scratch}/export", files=4)
    lake = Lake(f"{scratch}/lake")
    raw = jobs.read_export(spark, f"{scratch}/export", multiline=True)
    reports = jobs.ingest_batches(spark, raw, lake)
    landed = bronze.read_bronze(spark, lake, with_load_date=True)
    assert landed.columns == ["load_date", "ID", "Description", "Distancemi", "Road_Lane_Notes"]
    assert sorted((r.ID, r.Description, float(r.Distancemi), r.Road_Lane_Notes) for r in landed.collect()) == sorted(rows)
    assert [r.load_date for r in reports] == list(LOAD_DATES) and sum(r.rows for r in reports) == 60


def test_header_names_that_clash_are_an_error(spark, scratch):
    clashing = spark.createDataFrame([("A-1", "1", "2")], "ID string, `Wind Speed` string, wind_speed string")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        write_csv(clashing, f"{scratch}/export", files=1)
        with pytest.raises(ColumnNameCollision):
            jobs.read_export(spark, f"{scratch}/export")
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


@pytest.mark.parametrize("built_first", [False, True])
def test_deliveries_replace_their_own_load_date_only(spark, small, scratch, monkeypatch, built_first):
    lake, raw = Lake(scratch), raw_reports(spark, small)
    whole = rows_of(clean_reports(raw))
    if built_first:
        jobs.ingest_batches(spark, raw.where("Crossing"), lake)
        jobs.build_silver(spark, lake)
    cleaned = []
    monkeypatch.setattr(jobs, "clean_reports", lambda rows, **keep: cleaned.append(rows.count()) or clean_reports(rows, **keep))

    def deliver(batch, rows=raw):
        jobs.ingest_batch(spark, rows, lake, batch)
        return jobs.update_silver(spark, lake, LOAD_DATES[batch - 1])

    deliver(3)
    deliver(2, raw.where("NOT Crossing"))
    deliver(1)
    faulty = rows_of(silver.read_silver(spark, lake))
    assert faulty == rows_of(clean_reports(raw.where((load_batch("ID") != 2) | ~F.col("Crossing"))))

    # Made up for the test: the delivery stops after its rows are written.
    with monkeypatch.context() as stop:
        stop.setattr(silver, "_add_entry", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliver(2)
    assert rows_of(silver.read_silver(spark, lake)) == faulty
    assert deliver(2) == deliver(2) == cleaned[-1] == raw.where(load_batch("ID") == 2).count()
    assert rows_of(silver.read_silver(spark, lake)) == whole

    jobs.build_silver(spark, lake)
    assert silver.delivered_dates(spark, lake) == [] and rows_of(silver.read_silver(spark, lake)) == whole


def test_publish_that_breaks_off_can_be_retried(spark, scratch):
    catalog.prepare_database(spark, "retried_db", location=f"{scratch}/wh")
    name = catalog.save_table(spark.range(3), "retried_db", "kept")
    # Made up for the test: the last partition fails when the others are written.
    breaks = F.when(F.col("id") == 39, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made to fail"):
        catalog.save_table(spark.range(0, 40, 1, 8).select(breaks.alias("id")), "retried_db", "kept")
    assert spark.table(name).count() == 3
    # Made up for the test: a stop between the two renamings.
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}_previous")
    with pytest.raises(Exception, match="made to fail"):
        catalog.save_table(spark.range(40).select(breaks.alias("id")), "retried_db", "kept")
    assert spark.table(name).count() == 3
    assert spark.table(catalog.save_table(spark.range(7), "retried_db", "kept")).count() == 7
    assert [t.name for t in spark.catalog.listTables("retried_db") if not t.isTemporary] == ["kept"]


def test_publish_beside_files_of_a_failed_one(spark, scratch):
    catalog.prepare_database(spark, "left_db", location=f"{scratch}/wh")
    # Made up for the test: a task of a failed write ends late and leaves files where the write had its folder.
    spark.range(1).write.parquet(f"{scratch}/wh/kept_incoming/_temporary")
    for rows in (7, 5):
        assert spark.table(catalog.save_table(spark.range(rows), "left_db", "kept")).count() == rows
    assert [t.name for t in spark.catalog.listTables("left_db") if not t.isTemporary] == ["kept"]
