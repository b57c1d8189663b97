"""Builders of small made-up documents."""

from __future__ import annotations

import random

# Names that the operators use themselves; such columns must not disturb them.
CLASHING = "fp long, component_id long, score double, size long, start long, text_sha256 string, _copies int"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHING}"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(count))


def frame(spark, rows):
    """Documents from (doc_id, text, lang, source), with columns of clashing names."""
    return spark.createDataFrame([(*row, 1, 2, 3.0, 4, 5, "x", 6) for row in rows], SCHEMA)
