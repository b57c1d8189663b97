"""Benchmark passages inside training documents, exact or edited."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.staging import staged

SEED_WORDS = 5
#: A document is contaminated by an item whose alignment reaches this share of a perfect one.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Bits of the filter that tells tasks which seeds the test items have (2 MB).
FILTER_BITS = 1 << 24

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = re.compile(
    r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
)
_TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(SEED_WORDS)], np.uint64)


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code for each word; case and ASCII punctuation do not count.

    In scripts without spaces between words, each character is a word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    words = text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def seed_codes(words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """A 64-bit code for each run of ``size`` words, SEED_WORDS at most."""
    count = max(0, len(words) - size + 1)
    codes = np.zeros(count, np.uint64)
    for i, power in enumerate(_POWERS[:size]):
        codes += (words[i : i + count].astype(np.uint64) + np.uint64(1)) * power
    return (codes ^ (codes >> np.uint64(32))).view(np.int64)


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best local alignment's score and where it ends in ``item`` and ``words``."""
    offsets = np.arange(len(words) + 1) * -GAP
    row, best = np.zeros(len(words) + 1, np.int64), (0, 0, 0)
    for i, word in enumerate(item, 1):
        near = np.zeros_like(row)
        near[1:] = np.maximum(row[:-1] + np.where(words == word, MATCH, MISMATCH), row[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(near, 0) + offsets) - offsets, 0)
        at = int(row.argmax())
        if row[at] > best[0]:
            best = int(row[at]), i, at
    return best


def align_span(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """The alignment's share of a perfect score, and its first word and the one after its last in ``words``."""
    score, item_end, end = align(item, words)
    _, _, length = align(item[:item_end][::-1], words[:end][::-1])
    return score / (MATCH * len(item)), end - length, end


def test_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, seeds) of the test items that have words; an item shorter than a seed is one seed."""

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_codes(text.as_py()) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([w.view(np.int32) for w in words], pa.list_(pa.int32())),
                pa.array([seed_codes(w, min(SEED_WORDS, max(1, len(w)))) for w in words], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "seeds"])

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return items.mapInArrow(coded, "item_id long, words array<int>, seeds array<long>").where("size(seeds) > 0")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bits that are set for every seed of the test items."""
    slot = F.pmod(F.col("seed"), F.lit(FILTER_BITS)) + 1  # bitmaps count from one
    buckets = seeds.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in buckets.collect():
        start = (bucket - 1) * len(bits)
        found[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _regions(docs: DataFrame, seed_filter: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """The surroundings of all seeds of the given sizes in the documents: ``reach`` words before and after.

    Equal surroundings have the same ``passage``, a 128-bit digest of their words.
    ``nameless`` tells rows without a doc_id apart; it is null for the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            rows = []
            for doc_id, nameless, text in zip(*batch.columns):
                words = word_codes(text.as_py())
                by_size = [seed_codes(words, size) for size in sizes]
                seeds, places = np.concatenate(by_size), np.concatenate([np.arange(len(s)) for s in by_size])
                slots = seeds % FILTER_BITS
                hits = np.flatnonzero(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
                if len(hits):
                    row = doc_id.as_py(), nameless.as_py(), sha256(text.as_buffer()).hexdigest()
                    hits = hits[np.argsort(places[hits], kind="stable")]
                    for run in np.split(hits, np.flatnonzero(np.diff(places[hits]) > 2 * reach) + 1):
                        start = max(0, int(places[run[0]]) - reach)
                        around = words[start : places[run[-1]] + SEED_WORDS + reach].view(np.int32)
                        passage = blake2b(around.tobytes(), digest_size=16).digest()
                        rows.append((*row, start, passage, around, np.unique(seeds[run])))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _REGION_TYPES)], _REGION_NAMES)

    doc_id = F.col("doc_id").cast("long")
    nameless = F.when(doc_id.isNull(), F.monotonically_increasing_id())
    return docs.select(doc_id, nameless, F.col("text").cast("string")).mapInArrow(
        found,
        "doc_id long, nameless long, text_sha string, start long, passage binary, around array<int>, seeds array<long>",
    )


_REGION_NAMES = ["doc_id", "nameless", "text_sha", "start", "passage", "around", "seeds"]
_REGION_TYPES = [
    *(pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()),
    *(pa.list_(pa.int32()), pa.list_(pa.int64())),
]


def _contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float) -> DataFrame:
    """(doc_id, nameless, text_sha, item_id, score, first_word, end_word) of each passage that holds an item."""
    # Items go by a number of their own, since ids can be missing.
    items = staged(test_items(benchmark).withColumn("item", F.monotonically_increasing_id()), "test-items")
    seeds = items.select("item", F.explode(F.array_distinct("seeds")).alias("seed"))
    length = F.size("words")
    longest, sizes = items.agg(F.max(length), F.collect_set(F.least(length, F.lit(SEED_WORDS)))).first()
    regions = staged(_regions(docs, _seed_filter(seeds), sizes or [SEED_WORDS], longest or 0), "regions")

    hits = regions.select("passage", F.explode("seeds").alias("seed"))
    candidates = hits.join(seeds, "seed").select("passage", "item").distinct()
    passages = regions.groupBy("passage").agg(F.any_value("around").alias("around"))

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for passage, item_id, around, words in zip(*batch.columns):
                item, near = np.array(words.as_py()), np.array(around.as_py())
                # The share of the item's words that occur at all bounds the score from above.
                if np.isin(item, near).mean() >= min_score:
                    score, first, end = align_span(item, near)
                    if score >= min_score:
                        rows.append((passage.as_py(), item_id.as_py(), score, first, end))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND_TYPES)], _FOUND_NAMES)

    pairs = candidates.join(passages, "passage").join(items.drop("seeds"), "item")
    scored = pairs.select("passage", "item_id", "around", "words").mapInArrow(
        aligned, "passage binary, item_id long, score double, first long, end long"
    )
    return regions.drop("around", "seeds").join(scored, "passage").select(
        "doc_id",
        "nameless",
        "text_sha",
        "item_id",
        "score",
        (F.col("start") + F.col("first")).alias("first_word"),
        (F.col("start") + F.col("end")).alias("end_word"),
    )


_FOUND_NAMES = ["passage", "item_id", "score", "first", "end"]
_FOUND_TYPES = [pa.binary(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word): one row for each document and test item it holds.

    ``score`` is the alignment's share of a perfect one, at least ``min_score``;
    ``first_word`` and ``end_word`` bound the passage in the document's words
    (runs of letters and digits; single characters in scripts without spaces).
    Documents without a test item have no row, nor have null and empty texts.
    Items of fewer than five words are found where all their words stand in a
    row, so an item of one common word is found in many documents. Rows with
    equal ids count as one document or item, whose best alignment is given; each
    row with a null id is a document of its own, and items without an id count as one.
    Other columns are not read.

    A filter of fixed size lets the scan of the documents keep only the
    surroundings of seeds that test items have: five words in a row, or a whole
    shorter item. Surroundings are aligned with every item they share a seed with,
    equal ones only once for all documents that hold them. So a passage that keeps
    five words in a row is found however common these words are.
    """
    best = F.max_by(F.struct("first_word", "end_word"), F.struct("score", -F.col("first_word")))
    return (
        _contaminated(docs, benchmark, min_score)
        .groupBy("doc_id", "nameless", "item_id")
        .agg(F.max("score").alias("score"), best.alias("span"))
        .select("doc_id", "item_id", "score", "span.first_word", "span.end_word")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text holds no test item, whatever their doc_id."""
    found = _contaminated(docs, benchmark, MIN_SCORE).select("text_sha").distinct()
    text_sha = F.sha2(docs["text"].cast("string").cast("binary"), 256)
    return docs.join(found, text_sha == found["text_sha"], "left_anti").select(docs.columns)
