"""Column expressions: parsing, normalizing, keyed splits and formatting."""

from roadlake.functions.buckets import holdout_side, keyed_bucket, load_batch
from roadlake.functions.formatting import accuracy_percent, accuracy_text, round_accuracy
from roadlake.functions.naming import sanitize_name, sanitized_names
from roadlake.functions.parsing import (
    date_parts,
    normalize_text,
    parse_double,
    parse_severity,
    parse_timestamp,
)

__all__ = [
    "accuracy_percent",
    "accuracy_text",
    "date_parts",
    "holdout_side",
    "keyed_bucket",
    "load_batch",
    "normalize_text",
    "parse_double",
    "parse_severity",
    "parse_timestamp",
    "round_accuracy",
    "sanitize_name",
    "sanitized_names",
]
