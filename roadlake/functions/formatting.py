"""Presentation of accuracy figures for reports and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.columns import as_column


def finite_or_null(col: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    col = as_column(col)
    return F.when(~F.isnan(col), col)


def round_accuracy(col: Column | str, places: int = 4) -> Column:
    """Round half-up on the decimal value, to ``places`` places."""
    return F.round(finite_or_null(col), places)


def accuracy_text(col: Column | str, places: int = 4) -> Column:
    """The accuracy as text with exactly ``places`` decimals, such as '0.8655'."""
    rounded = round_accuracy(col, places)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{places}f", rounded))


def accuracy_percent(col: Column | str) -> Column:
    """The accuracy times 100 with exactly two decimals and '%', such as '86.55%'."""
    pct = F.round(finite_or_null(col) * F.lit(100.0), 2)
    return F.when(pct.isNotNull(), F.format_string("%.2f%%", pct))
