"""Exact duplicates of documents, found with a two-pass Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.staging import staged

#: Characters that do not count when texts are compared: ASCII white space.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Bits of the filter. Its bitmaps take an eighth of that in bytes (32 MB) at most.
FILTER_BITS = 1 << 28
HASHES = 2


def _slots(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _has_bit(bitmap: Column, slot: Column) -> Column:
    position = F.bitmap_bit_position(slot)
    octet = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(octet, (position % 8).cast("int")) == 1, F.lit(False))


def repeated_slots(digests: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """(bucket, bitmap): the filter's slots that more than one row sets.

    Only eight-byte slot numbers are shuffled here, already counted by each task.
    """
    return (
        digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
        .groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    )


def exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row for each row of ``docs``.

    Texts are equal when identical without ASCII white space; null counts as
    empty. Of equal texts the one with most characters stays, then the one with
    the smallest doc_id; ``keep_id`` names it. Rows that repeat a doc_id share
    its fate. Columns other than ``doc_id`` and ``text`` are not read.

    The first pass counts how many rows set each slot of a Bloom filter. The
    second looks every digest up: a row whose slots nobody else sets is unique
    and passes straight through, and only the others are shuffled and compared
    by their whole digest. The filter has a fixed size. With far more rows than
    ``filter_bits`` / 16 it lets more unique rows into the comparison, which
    costs time but changes no result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            F.char_length(text).alias("n_chars"),
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )
    bitmaps = staged(repeated_slots(digests, filter_bits), "repeated-slots")
    looked_up, repeated = digests, F.lit(True)
    for i, slot in enumerate(_slots(F.col("digest"), filter_bits)):
        table = F.broadcast(bitmaps).alias(f"pass{i}")
        looked_up = looked_up.join(table, F.bitmap_bucket_number(slot) == F.col(f"pass{i}.bucket"), "left")
        repeated = repeated & _has_bit(F.col(f"pass{i}.bitmap"), slot)
    looked_up = staged(looked_up.select("doc_id", "n_chars", "digest", repeated.alias("repeated")), "looked-up")

    unique = looked_up.where("NOT repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    suspects = looked_up.where("repeated")
    groups = suspects.groupBy("digest").agg(
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id"))).getField("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    # Read back from storage, the keepers bring no partitioning of their own, so a group of very many copies is split.
    compared = suspects.join(staged(groups, "keepers"), "digest").select("doc_id", "keep_id", "group_size", "digest")
    return unique.union(compared).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
