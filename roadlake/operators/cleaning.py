"""Bronze to silver: typing and normalizing raw accident rows.

Cleaning is a single projection, so Catalyst fuses it with the scan and
prunes every raw column silver does not keep. It neither drops nor
deduplicates rows: one silver row per raw row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.parsing import (
    date_parts,
    normalize_text,
    parse_double,
    parse_severity,
    parse_timestamp,
)
from roadlake.schemas import SILVER_COLUMNS

# Typed silver columns and the parser each applies to its raw text.
PARSERS = {
    "Start_Time": parse_timestamp,
    "Start_Lat": parse_double,
    "Start_Lng": parse_double,
    "Severity": parse_severity,
}
TEXT_COLUMNS = ("Description", "City", "State")


def clean_reports(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type and normalize raw reports into the silver columns, with the ``keep`` columns as they are.

    Start_Time becomes a UTC timestamp, coordinates doubles, Severity an int;
    Description, City and State are trimmed of plain spaces and lower-cased;
    year, month and day come from the parsed time and are null with it.
    """
    start = parse_timestamp("Start_Time")
    typed = raw.select(
        F.col("ID"),
        start.alias("Start_Time"),
        parse_double("Start_Lat").alias("Start_Lat"),
        parse_double("Start_Lng").alias("Start_Lng"),
        parse_severity("Severity").alias("Severity"),
        *[normalize_text(c).alias(c) for c in TEXT_COLUMNS],
        *keep,
    )
    return typed.select(*typed.columns, *date_parts("Start_Time")).select(*SILVER_COLUMNS, *keep)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per typed column: raw nulls, values that failed to parse, values parsed.

    Each value is parsed once in a projection; one global aggregate then
    counts (partial counts per task, one tiny final merge), unpivoted to one
    row per column.
    """
    columns = []
    for name, parser in PARSERS.items():
        columns += [F.col(name).alias(f"{name}__raw"), parser(name).alias(f"{name}__typed")]
    pairs = raw.select(*columns)
    aggs = []
    for name in PARSERS:
        raw_col, typed = F.col(f"{name}__raw"), F.col(f"{name}__typed")
        aggs += [
            F.count_if(raw_col.isNull()).alias(f"{name}__raw_null"),
            F.count_if(raw_col.isNotNull() & typed.isNull()).alias(f"{name}__failed"),
            F.count_if(typed.isNotNull()).alias(f"{name}__parsed"),
        ]
    totals = pairs.agg(*aggs)
    rows = ", ".join(
        f"'{n}', `{n}__raw_null`, `{n}__failed`, `{n}__parsed`" for n in PARSERS
    )
    return totals.selectExpr(
        f"stack({len(PARSERS)}, {rows}) AS (column, raw_null, failed, parsed)"
    )


def distinct_parsed(values: DataFrame, source: str, parser, name: str) -> DataFrame:
    """One row per distinct non-null raw text: the text and what it parses to."""
    return (
        values.select(F.col(source).alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
        .select("raw", parser("raw").alias(name))
    )
