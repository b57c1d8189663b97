"""Hotspots, quantiles, trends, road names and quarantined reports on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from roadlake.lake import Lake
from roadlake.operators.durations import grouped_quantiles
from roadlake.operators.hotspots import accident_hotspots
from roadlake.operators.quality import REQUIRED
from roadlake.operators.roads import dangerous_roads
from roadlake.operators.trends import city_trends, late_reports
from roadlake.plans import jobs
from roadlake.schemas import RAW_SCHEMA
from roadlake.sources.silver import read_partitioned


def flood_fill(points):
    """The hotspots of some points: {first cell: (cells, rows)}."""
    counts = Counter((math.floor(20 * lat), math.floor(20 * lng)) for lat, lng in points)
    dense = {c for c, n in counts.items() if n * len(counts) >= 3 * len(points)}
    found = {}
    while dense:
        group, open_now = set(), [min(dense)]
        first = open_now[0]
        while open_now:
            a, b = open_now.pop()
            if (a, b) in dense:
                dense.remove((a, b))
                group.add((a, b))
                open_now += [(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        found[first] = (len(group), sum(counts[c] for c in group))
    return found


def chains(rng):
    """Points along winding roads, with single ones scattered around them."""
    points = [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(900)]
    for _ in range(4):
        lat, lng = rng.uniform(-4, 4), rng.uniform(-4, 4)
        for _ in range(40):
            points += [(lat, lng)] * 6
            lat, lng = lat + rng.choice((-0.05, 0, 0.05)), lng + 0.05
    return points


def test_hotspots_equal_a_flood_fill(spark):
    edges = [(90.0, 180.0), (-90.0, -180.0), (10.0, 180.0), (10.0, -180.0), (10.04, 179.99)]
    points = chains(random.Random(3)) + [p for p in edges for _ in range(9)]
    odd = [(None, 1.0), (91.0, 0.0), (0.0, 999.0), (float("nan"), 0.0)]
    rows = spark.createDataFrame([*points, *odd], "Start_Lat double, Start_Lng double")
    found = {(r.lat_cell, r.lng_cell): (r.cells, r["count"]) for r in accident_hotspots(rows).collect()}
    assert found == flood_fill(points) and max(cells for cells, _ in found.values()) > 20
    assert accident_hotspots(rows.where("Start_Lng = 999")).count() == 0


@pytest.mark.parametrize("width", [1, 7, 10**6])
def test_grouped_quantiles_are_values_of_the_rows(spark, width):
    rng = random.Random(width)
    groups = {"a": [5], "b": [rng.randint(0, 50) for _ in range(101)], None: [3] * 40 + [9] * 10}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v long").repartition(5)
    found = {r.k: tuple(r)[1:] for r in grouped_quantiles(rows, ["k"], "v", (50, 90, 100), width).collect()}
    place = lambda vs, p: sorted(vs)[(len(vs) * p + 99) // 100 - 1]
    assert found == {k: (len(vs), *[place(vs, p) for p in (50, 90, 100)]) for k, vs in groups.items()}


def test_city_trends_fill_months_of_the_year_before(spark):
    months = [("x", 2020, 1), ("x", 2020, 1), ("x", 2021, 1), ("y", 2020, 3), (None, 2021, 5), ("gone", 2020, 6)]
    rows = spark.createDataFrame(
        [("tx", c, dt.datetime(y, m, 2), y, m) for c, y, m in months] + [("tx", "undated", None, None, None)],
        "State string, City string, Start_Time timestamp, year int, month int",
    )
    found = {tuple(r)[1:] for r in city_trends(rows).collect()}
    assert found == {
        ("x", 2020, 1, 2, None, None), ("x", 2021, 1, 1, 2, -1),
        ("y", 2020, 3, 1, None, None), ("y", 2021, 3, 0, 1, -1),
        (None, 2021, 5, 1, 0, 1), ("gone", 2020, 6, 1, None, None),
    }
    assert city_trends(rows.where("City = 'undated'")).count() == 0


def test_reports_are_late_beyond_thirty_whole_days(spark):
    day = dt.date(2025, 1, 1)
    times = ["2021-03-31 00:00:00", "2021-03-01 00:00:00", "2021-02-28 23:59:59", "N/A", None]
    rows = spark.createDataFrame([(day, t) for t in times] + [(dt.date(2025, 1, 2), None)], "load_date date, Start_Time string")
    found = {r.load_date: (r.rows, r.newest, r.late) for r in late_reports(rows).collect()}
    assert found == {day: (5, dt.datetime(2021, 3, 31), 1), dt.date(2025, 1, 2): (1, None, 0)}


def test_road_names_stand_alone(spark):
    texts = {
        "on i-95 near us-1, again i-95": {"i-95", "us-1"},
        "ski-95 i-95a éi-5 i-5é i-٣ i-5٣ sr-": set(),
        "(cr-007)/sr-12\ni-95": {"cr-007", "sr-12", "i-95"},
    }
    rows = spark.createDataFrame([(str(i), 7, t) for i, t in enumerate([*texts, None])], "State string, Severity int, Description string")
    found = defaultdict(set)
    for r in dangerous_roads(rows).collect():
        assert r["count"] == 1 and r.mean_severity is None
        found[int(r.State)].add(r.road)
    assert [found[i] for i in range(4)] == [*texts.values(), set()]


def test_quarantine_lists_every_fault(spark, scratch):
    # Made-up reports for the test: one usable, one with every fault.
    good = dict(ID="A-1", Start_Time="2021-01-02", Start_Lat=" 40.5 ", Start_Lng="-75", Severity="2.0", City=" Rome ", State="ga")
    bad = dict(ID="A-2", Start_Time="N/A", Start_Lat="999", Start_Lng=None, Severity="1e1", City="  ", State=None)
    rows = spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in (good, bad, bad)], RAW_SCHEMA)
    lake = Lake(scratch)
    held = jobs.quarantine_reports(spark, rows, lake).collect()
    assert [r.asDict() for r in held] == [bad | {"reasons": list(REQUIRED)}] * 2
    assert [r.City for r in read_partitioned(spark, lake.checked).collect()] == ["rome"]
    assert jobs.quarantine_reports(spark, rows.where("ID = 'A-1'"), lake).count() == 0
