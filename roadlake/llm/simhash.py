"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.staging import staged
from roadlake.operators.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints link when at most this many of their 64 bits differ.
MAX_BITS = 2
#: Fingerprints are searched by two segments of so many bits. If two of them link, one segment differs in one bit at most.
SEGMENT_BITS = 32
#: Fingerprints that share a segment and are still compared with each other one by one.
CROWDED = 64
#: Shingles whose bits are counted at once, which bounds the memory of very long texts.
BLOCK = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer words than a shingle has one shingle of all its words;
    one without words, or null, has the fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    size = min(words, len(parts))
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[: len(parts) - size + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        octets = hashes[i : i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, fp long"
    )


def _segments(fp: Column) -> list[Column]:
    """The low and the high half of a fingerprint, each followed by one bit that tells which half it is."""
    low = fp.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    return [F.shiftleft(low, 1), F.shiftleft(F.shiftrightunsigned(fp, SEGMENT_BITS), 1).bitwiseOR(F.lit(1).cast("long"))]


def _ball(value: Column, first: int, bits: int) -> Column:
    """The value itself and each value that differs from it in one of ``bits`` bits from ``first`` on."""
    flips = [1 << bit for bit in range(first, first + bits)]
    signed = [flip - (1 << 64) if flip >> 63 else flip for flip in flips]
    return F.transform(F.array(F.lit(0).cast("long"), *map(F.lit, signed)), lambda flip: value.bitwiseXOR(flip))


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def _crowded_links(prints: DataFrame) -> DataFrame:
    """Links that join fingerprints as all their links would, at most 65 for each however many are near each other.

    Each fingerprint stands at itself and at all values one bit away. Two that differ in
    one or two bits meet at one of these at least, and any two that meet link, so
    neighbours at a value are enough.
    """
    slots = prints.select("fp", F.explode(_ball(F.col("fp"), 0, 2 * SEGMENT_BITS)).alias("slot"))
    before = F.lag("fp").over(Window.partitionBy("slot").orderBy("fp")).alias("other")
    return slots.select("fp", before).where(_near("fp", "other"))


def near_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(a, b): links between the distinct fingerprints ``fp`` that differ in at most two bits.

    Multi-index hashing: a table files every fingerprint under each of its segments. For
    each segment the Hamming ball of radius one is enumerated, its members
    are looked up in the table, and the complete distance of what is found is verified.
    A segment that more than ``crowded`` fingerprints share, as in large groups of near
    copies, is not compared pair by pair. All that look it up are linked through
    the values between them, which connects the same fingerprints.
    """
    table = prints.select(F.col("fp").alias("other"), F.explode(F.array(*_segments(F.col("fp")))).alias("segment"))
    balls = F.concat(*[_ball(segment, 1, SEGMENT_BITS) for segment in _segments(F.col("fp"))])
    lookups = prints.select("fp", F.explode(balls).alias("segment"))
    full = staged(table.groupBy("segment").count().where(F.col("count") > crowded).select("segment"), "crowded-segments")
    found = lookups.join(table.join(full, "segment", "left_anti"), "segment").where(_near("fp", "other"))
    among = lookups.join(full, "segment", "left_semi").select("fp").distinct()
    both = found.select("fp", "other").where("fp <> other").union(_crowded_links(among))
    return both.select(F.col("fp").alias("a"), F.col("other").alias("b"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most two bits. Equal texts share a
    fingerprint and so a component; null and empty texts have the fingerprint
    zero and link like any other. Columns other than ``doc_id`` and ``text``
    are not read. Rows with a null doc_id keep a row of their own and name the
    component by its smallest known id, null if there is none; others link over them
    like over any row.
    """
    hashed = staged(fingerprints(docs, words), "fingerprints")
    distinct = staged(hashed.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp"))).select(F.col("id").alias("fp"), "component")
    grouped = staged(
        distinct.join(groups, "fp", "left").select("fp", "id", F.coalesce("component", "fp").alias("component")),
        "grouped-fingerprints",
    )
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = grouped.join(names, "component").select("fp", "component_id")
    return hashed.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_row``: a number for each row that grows with doc_id, null ids last."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_row")
    return staged(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that stay: of each group of near duplicates one row, with the smallest doc_id.

    Where ids are null or repeated, rows are numbered in a copy of ``docs`` to tell them apart.
    """
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        rows, key = _numbered(docs), "_row"
    found = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), words)
    dropped = found.where("component_id < doc_id").select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)
