"""Toxicity of whole texts from a weighted lexicon that is learned from labels."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.language import in_fold
from roadlake.llm.staging import staged

#: Labelled documents, toxic and other, that the lexicon is learned from at most (on average).
SAMPLE = {1: 4000, 0: 12000}
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
#: Lexicon entries are whole words of any length, or first letters of words, at least and at most so many.
STEM_LETTERS = range(4, 9)
#: An entry occurs in this share of the toxic documents at least, and in three of them.
MIN_SHARE = 0.004
#: It is so many times as frequent among toxic documents as among others.
MIN_RATIO = 20
#: Hits are divided by 1 + words / TYPICAL_WORDS.
TYPICAL_WORDS = 1000
#: Phrases in which an otherwise toxic word is harmless.
EXCEPTIONS = ("trash can", "trash cans", "trash bag", "trash bags", "trash bin", "clown fish", "clownfish", "pond scum")

#: Cyrillic, Greek and other letters that look like Latin ones.
LOOK_ALIKES = {
    "a": "аα",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "һ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "п",
    "o": "оοσ",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
HOMOGLYPHS = {ord(other): latin for latin, others in LOOK_ALIKES.items() for other in others}
_OTHER_SCRIPT = re.compile("[ıͰ-ԯ]")
#: Digits and signs that stand for letters, as in "1d10t".
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_PLAIN = {i: SUBSTITUTES.get(chr(i), chr(i) if chr(i).isalnum() else " ") for i in range(128)}
_PLAIN_BYTES = bytes(ord(_PLAIN[i]) if i < 128 else i for i in range(256))


def fold(text: str | None) -> str:
    """Lower-case words between single spaces, with look-alike letters and digits replaced."""
    text = (text or "").lower()
    if _OTHER_SCRIPT.search(text):
        text = text.translate(HOMOGLYPHS)
    words = text.encode("utf-8", "surrogatepass").translate(_PLAIN_BYTES).split()
    return f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "


def stems(text: str | None) -> set[str]:
    """What a text offers to the lexicon: its words' beginnings, and whole words marked by a space."""
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEM_LETTERS if n <= len(word))
    return found


class Lexicon:
    """Weighted entries, found in one pass over a text with an Aho-Corasick automaton."""

    def __init__(self, weights: dict[str, float], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            self._automaton.add_word(entry, (len(entry), weight))
        for phrase in exceptions:
            folded = fold(phrase)
            self._automaton.add_word(folded, (len(folded), None))
        self._empty = not len(self._automaton)
        self._automaton.make_automaton()

    def mass(self, text: str | None) -> float:
        """Summed weights of the entries in a text, outside exception phrases, relative to its length."""
        folded = fold(text)
        if self._empty:
            return 0.0
        hits, harmless = [], []
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                hits.append((start, weight))
        if harmless:
            harmless.sort()
            starts, ends = [a for a, _ in harmless], list(accumulate((b for _, b in harmless), max))
            before = ((bisect_right(starts, at), at, weight) for at, weight in hits)
            hits = [(at, weight) for i, at, weight in before if not i or ends[i - 1] <= at]
        return math.fsum(weight for _, weight in hits) / (1 + folded.count(" ") / TYPICAL_WORDS)


def choose_entries(counts: Iterable[tuple[str, int, int]], toxic: int, other: int) -> dict[str, float]:
    """Weights of the entries worth keeping, from (stem, toxic documents, other documents).

    The weight is the logarithm of how much more frequent the stem is among the
    toxic documents. A stem is left out if a shorter one that is kept covers it.
    """
    weights: dict[str, float] = {}
    for stem, in_toxic, in_other in sorted(counts, key=lambda c: (len(c[0].rstrip()), c[0])):
        ratio = ((in_toxic + 0.5) / (toxic + 1)) / ((in_other + 0.5) / (other + 1))
        if ratio >= MIN_RATIO and not any(stem[:n] in weights for n in range(2, len(stem))):
            weights[stem] = math.log(ratio)
    return weights


def fit_scale(masses: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from masses to the chance of label 1 (Platt scaling)."""
    positives = toxic.sum()
    goal = np.where(toxic, (positives + 1) / (positives + 2), 1 / (len(toxic) - positives + 2))
    rows, curve = np.stack([masses, np.ones(len(masses))]), np.array([1.0, -3.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ rows, -30, 30)))
        slope = rows @ (goal - chance) - 1e-3 * curve
        bend = (rows * (chance * (1 - chance))) @ rows.T + 1e-3 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(0.0, float(curve[0])), float(curve[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> DataFrame:
    """(text, toxic) of about so many documents of each label, picked by a hash of their id.

    Documents of the held-out fold and null labels are left out.
    """
    known = labels.where(F.col("toxic").isin(*sample) & F.col("doc_id").isNotNull()).where(
        ~in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    )
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    picked = [F.col("toxic").eqNullSafe(label) & (chance < sample[label] / n) for label, n in sizes.items()]
    some = known.where(picked[0] if len(picked) == 1 else picked[0] | picked[1]) if picked else known.limit(0)
    chosen = F.broadcast(some.select("doc_id", "toxic").distinct())
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, sample: dict[int, int] = SAMPLE
) -> DataFrame:
    """``docs`` with a column ``score``, the chance from 0 to 1 that a text's label is 1.

    The lexicon is learned from the texts of a bounded sample of ``labels``
    (doc_id, toxic 0 or 1), never from documents of the held-out fold. Every
    text is scored whole; null and empty texts have no hits and get the lowest
    score. Without labels of both kinds every score is 0. A column named
    ``score`` is replaced.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(*batch.columns):
                found[toxic.as_py()].update(stems(text.as_py()))
            # Stems that no toxic document here has still count against the same stems elsewhere.
            names = list(found[0].keys() | found[1].keys())
            sums = [pa.array([found[label][name] for name in names], pa.int64()) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *sums], ["stem", "toxic", "other"])

    def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(weights, exceptions)
        for batch in batches:
            masses = [lexicon.mass(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(masses, pa.float64()), batch.column(1)], ["mass", "toxic"])

    rows = labelled_sample(docs, labels, sample).select(F.col("text").cast("string"), F.col("toxic").cast("int"))
    rows = staged(rows, "labelled-texts")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return docs.withColumn("score", F.lit(0.0))
    stem_counts = rows.mapInArrow(counted, "stem string, toxic long, other long").groupBy("stem")
    frequent = stem_counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(
        (F.col("toxic") >= max(3, MIN_SHARE * sizes[1])) & (F.col("toxic") * sizes[0] > F.col("other") * sizes[1])
    )
    weights = choose_entries(map(tuple, frequent.collect()), sizes[1], sizes[0])
    known = rows.mapInArrow(weighed, "mass double, toxic int").toPandas()
    slope, offset = fit_scale(known["mass"].to_numpy(), known["toxic"].to_numpy() == 1)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(weights, exceptions)
        for batch in texts:
            masses = np.array([lexicon.mass(text.as_py()) for text in batch])
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * masses + offset, -30, 30))), pa.float64())

    return docs.withColumn("score", scored(F.col("text").cast("string")))
