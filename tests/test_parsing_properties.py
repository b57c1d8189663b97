"""Parsers against a plain Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.functions.parsing import parse_double, parse_severity, parse_timestamp

NUMBER = re.compile(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*")
STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?)?")


def py_double(text):
    m = NUMBER.fullmatch(text) if text is not None else None
    return float(m.group(1)) if m else None


def py_severity(text):
    d = py_double(text)
    if d is None or not (-2147483649.0 < d < 2147483648.0):
        return None
    return int(math.trunc(d))


def py_timestamp(text):
    if text is None:
        return None
    m = STAMP.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None


numbers = st.one_of(
    st.text(alphabet=" +-.eE0123456789naNIf", max_size=12),
    st.builds(lambda x, pad: f"{pad}{x}{pad}", st.floats(allow_nan=False, allow_infinity=False).map(repr),
              st.sampled_from(["", " ", "\t"])),
    st.integers(min_value=-(10**12), max_value=10**12).map(str),
)
stamps = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac, sep, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{pad}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61), st.sampled_from(["", ".1", ".123456", ".123456789"]), st.sampled_from([" ", "T", "/"]),
        st.sampled_from(["", " ", "\t"]),
    ),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-: T./", max_size=22),
)

def py_micros(text):
    """Microseconds since 1970; year 0, which datetime lacks, is read one calendar cycle of 400 years later."""
    in_year_0 = text.strip().startswith("0000-")
    stamp = py_timestamp(text.replace("0000-", "0400-", 1) if in_year_0 else text)
    if stamp is None:
        return None
    since = (stamp - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return since - 146_097 * 86_400_000_000 * in_year_0


SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r[0] for r in df.orderBy("i").select(fn("raw")).collect()]


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=40))
def test_numbers(spark, values):
    assert _spark_values(spark, parse_double, values) == [py_double(v) for v in values]
    assert _spark_values(spark, parse_severity, values) == [py_severity(v) for v in values]


@SETTINGS
@given(st.lists(stamps, min_size=1, max_size=40))
def test_timestamps(spark, values):
    found = _spark_values(spark, lambda col: F.unix_micros(parse_timestamp(col)), values)
    assert found == [py_micros(v) for v in values]
