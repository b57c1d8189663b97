"""Parsing and normalizing raw text, and the landing rename."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlake.functions import naming
from roadlake.functions.parsing import (
    date_parts,
    normalize_text,
    parse_double,
    parse_severity,
    parse_timestamp,
    utc_hour,
)


def _apply(spark, fn, values, ansi=True):
    spark.conf.set("spark.sql.ansi.enabled", str(ansi).lower())
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
        return [r[0] for r in df.orderBy("i").select(fn("raw")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("ansi", [True, False])
def test_timestamp(spark, ansi):
    values = [
        "2021-03-04 05:06:07.123456789",
        "2021-03-04",
        "2020-02-29 23:59:59",
        "2021-02-30 00:00:00",
        "2019-13-01 00:00:00",
        "24/12/2020 10:00",
        "N/A",
        "",
        None,
        " 2022-06-25T06:57:52 ",
        "2021-01-01 24:00:00",
        "2021-01-01 10:00",
        "2019-02-29 00:00:00",
        "2023-02-06 17:01:08.8",
    ]
    got = _apply(spark, parse_timestamp, values, ansi)
    assert got == [
        dt.datetime(2021, 3, 4, 5, 6, 7, 123456),
        dt.datetime(2021, 3, 4),
        dt.datetime(2020, 2, 29, 23, 59, 59),
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2022, 6, 25, 6, 57, 52),
        None,
        None,
        None,
        dt.datetime(2023, 2, 6, 17, 1, 8, 800000),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Chatham"])
def test_timestamp_and_parts_ignore_session_zone(spark, zone):
    values = ["2021-07-01 23:30:00", "2021-03-14 02:30:00", "2021-11-07 01:30:00", "1969-12-31 23:59:59", "2020-02-29"]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
        ts = parse_timestamp("raw")
        rows = df.orderBy("i").select(
            F.unix_seconds(ts).alias("epoch"), *date_parts(ts), utc_hour(ts).alias("hour")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for value, row in zip(values, rows):
        expected = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
        assert row["epoch"] == int(expected.timestamp())
        assert (row["year"], row["month"], row["day"], row["hour"]) == (
            expected.year, expected.month, expected.day, expected.hour
        )


@pytest.mark.parametrize("ansi", [True, False])
def test_double(spark, ansi):
    got = _apply(spark, parse_double, [" -84.5 ", "999", "n/a", "", "1e3", "NaN", "Infinity", "1d", "0x10", None], ansi)
    assert got == [-84.5, 999.0, None, None, 1000.0, None, None, None, None, None]


@pytest.mark.parametrize("ansi", [True, False])
def test_severity(spark, ansi):
    values = [" 3 ", "2.7", "1e1", "NaN", "99999999999", "2.0", "-1", "0", "", "high", "-2.9", "2147483647", None]
    got = _apply(spark, parse_severity, values, ansi)
    assert got == [3, 2, 10, None, None, 2, -1, 0, None, None, -2, 2147483647, None]


def test_normalize(spark):
    got = _apply(spark, normalize_text, ["  New  YORK ", "\t A ", "  ", None, "ÎLE MORVAN", "Marlowick "])
    assert got == ["new  york", "\t a", "", None, "île morvan", "marlowick "]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("  AbC ",), ("x\t",)], "raw string")
    once = df.select(normalize_text("raw").alias("raw"))
    twice = once.select(normalize_text("raw").alias("raw"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize(
    "name, expected",
    [
        ("Distance(mi)", "Distancemi"),
        ("Wind Speed(km/h)", "Wind_Speedkm_h"),
        ("a/b", "a/b"),
        ("a;b", "a;b"),
        ("Distance_mi", "Distance_mi"),
        ("x=y", "x=y"),
    ],
)
def test_sanitize_name(name, expected):
    assert naming.sanitize_name(name) == expected


def test_sanitize_collision():
    with pytest.raises(naming.ColumnNameCollision):
        naming.sanitized_names(["a b", "A_B"])
    assert naming.sanitized_names(["a b", "c"]) == ["a_b", "c"]
