"""Passages that occur more than once in a corpus, found with enhanced suffix arrays.

One suffix array of a whole corpus fits no machine, so its suffixes are dealt to
groups. The key of a suffix is the smallest hash among the short strings within
its first ``min_bytes`` bytes. Equal beginnings have equal keys, so every repeat
of that length lies whole within one group, whose suffix array is built alone.
Suffixes that follow each other mostly share their key. Such a run of suffixes
travels as one piece of text, and only pieces whose key occurs again, in another piece or within
the piece itself, travel at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roadlake.llm.staging import staged

#: A passage is a repeat if it has at least this many bytes in common with another.
MIN_BYTES = 400
#: Bytes of text whose suffixes are sorted at once, 1 << 20 at most. Larger groups are compared window by window.
GROUP_BYTES = 1 << 20
#: Suffixes whose keys are computed at once, which bounds the memory of very long texts.
BLOCK = 1 << 16

_ROOT = 0x9E3779B97F4A7C15
_PIECE = "row binary, start long, suffixes int, key long, loops boolean, piece binary"
_REPEAT = "piece binary, offset int, length int, repeat binary, within binary"


def _gram(min_bytes: int) -> int:
    """Bytes of the short strings whose hashes give a suffix its key."""
    return max(1, min_bytes // 6)


def _powers(root: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, root, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def gram_hashes(octets: np.ndarray, min_bytes: int, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """A hash of the short string that starts at each byte."""
    gram = _gram(min_bytes)
    sums = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum((octets + np.uint64(1)) * powers[: len(octets)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * inverses[: len(sums) - gram]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def suffix_keys(hashes: np.ndarray, min_bytes: int) -> np.ndarray:
    """The key of every suffix of at least ``min_bytes`` bytes: the smallest hash among its first short strings."""
    lowest, width, wanted = hashes, 1, min_bytes - _gram(min_bytes) + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest


def text_pieces(text: bytes, min_bytes: int, powers: np.ndarray, inverses: np.ndarray) -> Iterator[tuple]:
    """(start, suffixes, key, loops, piece): runs of suffixes with one key, with a digest of the text they need.

    ``loops`` is set if the short string behind the key occurs again in the run's text.
    Only then can two of its suffixes begin alike.
    """
    octets = np.frombuffer(text, np.uint8)
    for at in range(0, len(text) - min_bytes + 1, BLOCK):
        hashes = gram_hashes(octets[at : at + BLOCK + min_bytes - 1], min_bytes, powers, inverses)
        keys = suffix_keys(hashes, min_bytes)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        lengths = np.diff(starts, append=len(keys))
        if lengths.max() > min_bytes:  # Text that repeats a few bytes over and over has one key for very long.
            parts = -(-lengths // min_bytes)
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + inner * min_bytes
            lengths = np.diff(starts, append=len(keys))
        loops = [False] * len(starts)
        in_order = np.sort(hashes)
        if (in_order[1:] == in_order[:-1]).any():
            ends = starts + lengths + min_bytes - _gram(min_bytes)
            loops = [np.count_nonzero(hashes[a:b] == keys[a]) > 1 for a, b in zip(starts.tolist(), ends.tolist())]
        names = keys[starts].view(np.int64).tolist()
        for start, count, key, loop in zip((starts + at).tolist(), lengths.tolist(), names, loops):
            yield start, count, key, loop, xxh3_128_digest(text[start : start + count + min_bytes - 1])


def _sorted_suffixes(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """All suffixes in order, and each suffix's rank by its first 4, 8, 16 ... codes of nine bits.

    Keys are sorted together with their places, which takes three numbers of 21 bits at most.
    """
    count, bits = len(codes), len(codes).bit_length()
    places = np.arange(count)
    padded = np.concatenate([codes, np.zeros(4, np.int64)])
    keys = padded[:count] << 27 | padded[1 : count + 1] << 18 | padded[2 : count + 2] << 9 | padded[3 : count + 3]
    width, ranks = 4, []
    while True:
        keys = np.sort(keys << bits | places)
        order = keys & (1 << bits) - 1
        keys >>= bits
        rank = np.zeros(count + 1, np.int32)
        rank[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ranks.append((width, rank))
        if width >= longest or rank[order[-1]] == count:
            return order, ranks
        keys = rank[:-1].astype(np.int64) << bits
        keys[: max(0, count - width)] |= rank[width:-1]
        width *= 2


def _common_prefixes(a: np.ndarray, b: np.ndarray, codes: np.ndarray, ranks: list) -> np.ndarray:
    """How many codes the suffixes at ``a`` and ``b`` have in common."""
    length, end = np.zeros(len(a), np.int64), len(codes)
    for width, rank in reversed(ranks):
        length += width * (rank[np.minimum(a + length, end)] == rank[np.minimum(b + length, end)])
    padded, open_now = np.append(codes, -1), np.ones(len(a), bool)
    for _ in range(3):
        open_now &= padded[np.minimum(a + length, end)] == padded[np.minimum(b + length, end)]
        length += open_now
    return length


def _repeat_tree(prefixes: list[int], new_left: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """The maximal repeats among neighbouring suffixes, from a scan of their common prefixes with a stack.

    ``prefixes`` holds the common prefix of each suffix with the next one, and
    ``new_left`` how many suffixes up to each one follow another byte than the one
    before. An interval of suffixes is a maximal repeat if they do not all follow
    the same byte, for else it could be extended to the left. Returns each suffix's
    longest repeat (-1: none) and, for each repeat, its length, the next
    shorter repeat that encloses it (-1: none) and one of its suffixes.
    """
    count = len(prefixes) + 1
    longest, lengths, within, member = [-1] * count, [], [], []
    open_now, loose = [], []
    for last, prefix in enumerate([*prefixes, 0]):
        loose.append((last, last, False))
        first = last
        while open_now and open_now[-1][0] > prefix:
            length, first = open_now.pop()
            if new_left[last] == new_left[first]:
                continue
            repeat = len(lengths)
            while loose and loose[-1][0] >= first:
                _, item, is_repeat = loose.pop()
                (within if is_repeat else longest)[item] = repeat
            loose.append((first, repeat, True))
            lengths.append(length)
            within.append(-1)
            member.append(first)
        if prefix and (not open_now or open_now[-1][0] < prefix):
            open_now.append((prefix, first))
    return longest, lengths, within, member


def maximal_repeats(pieces: list[tuple[bytes, int]], min_bytes: int) -> Iterator[tuple[int, int, int, bytes, bytes | None]]:
    """(piece, offset, length, repeat, within): where maximal repeats of ``min_bytes`` or more occur in some texts.

    Each text comes with the number of its suffixes that count. A suffix is listed
    with the longest repeat that starts there. ``repeat`` is a digest of its
    bytes, and ``within`` that of the next shorter repeat that begins it, whose
    occurrences are its own and those of all repeats within it.
    """
    sizes = np.array([len(text) for text, _ in pieces], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = np.zeros(int((sizes + 1).sum()), np.int64)
    for start, (text, _) in zip(starts.tolist(), pieces):
        codes[start : start + len(text)] = np.frombuffer(text, np.uint8)
        codes[start : start + len(text)] += 1
    counts = np.zeros(len(codes), bool)
    for start, (_, suffixes) in zip(starts.tolist(), pieces):
        counts[start : start + suffixes] = True
    order, ranks = _sorted_suffixes(codes, int(sizes.max()))
    order = order[counts[order]]
    piece = np.searchsorted(starts, order, side="right") - 1
    left = starts[piece] + sizes[piece] - order
    prefixes = np.minimum(_common_prefixes(order[:-1], order[1:], codes, ranks), np.minimum(left[:-1], left[1:]))
    # A piece's first suffix may follow any byte, so it differs from all others.
    before = np.where(order == starts[piece], -1 - piece, codes[order - 1])
    new_left = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], prefixes >= min_bytes, [0]])))
    for first, last in edges.reshape(-1, 2).tolist():
        if new_left[first] == new_left[last]:
            continue
        found = _repeat_tree(prefixes[first:last].tolist(), new_left[first : last + 1].tolist())
        longest, lengths, within, member = found
        names = []
        for length, at in zip(lengths, member):
            text, start = pieces[piece[first + at]][0], int(order[first + at] - starts[piece[first + at]])
            names.append(xxh3_128_digest(text[start : start + length]))
        for at, repeat in enumerate(longest):
            if repeat >= 0:
                offset = int(order[first + at] - starts[piece[first + at]])
                outer = names[within[repeat]] if within[repeat] >= 0 else None
                yield int(piece[first + at]), offset, lengths[repeat], names[repeat], outer


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


_PIECE_TYPES = [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
_REPEAT_TYPES = [pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
_REPEAT_NAMES = ["piece", "offset", "length", "repeat", "within"]


def _with_row(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text): the texts in UTF-8; rows with equal id and text share ``row``."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    row = F.unhex(F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"), F.lit(b":"), text)))
    return docs.select(row.alias("row"), doc_id.alias("doc_id"), text.alias("text"))


def _cut(docs: DataFrame, min_bytes: int) -> DataFrame:
    """The pieces of all documents, without their text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(_ROOT, BLOCK + min_bytes)
        inverses = _powers(pow(_ROOT, -1, 1 << 64), BLOCK + min_bytes)
        for batch in batches:
            rows = []
            for row, text in zip(*batch.columns):
                row, text = row.as_py(), text.as_py()
                rows += [(row, *piece) for piece in text_pieces(text, min_bytes, powers, inverses)]
            yield _table(rows, ["row", "start", "suffixes", "key", "loops", "piece"], _PIECE_TYPES)

    return _with_row(docs).select("row", "text").where(F.octet_length("text") >= min_bytes).mapInArrow(cut, _PIECE)


def _scan_groups(texts: DataFrame, min_bytes: int, group_bytes: int) -> DataFrame:
    """The maximal repeats of each group of pieces, whole groups at a time."""

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(rows: list[tuple]) -> pa.RecordBatch:
            found = maximal_repeats([(text, suffixes) for *_, suffixes, text in rows], min_bytes) if rows else ()
            return _table([(rows[i][2], *repeat) for i, *repeat in found], _REPEAT_NAMES, _REPEAT_TYPES)

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if not rows or row[0] != rows[-1][0]:
                    if size + row[1] > group_bytes:
                        yield repeats(rows)
                        rows, size = [], 0
                    size += row[1]
                rows.append(row)
        yield repeats(rows)

    ordered = texts.select("key", "size", "piece", "suffixes", "text").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(scanned, _REPEAT)


def _compare_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The repeats of groups too large for one task: every window of ``min_bytes`` bytes that occurs again."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, suffixes, text in zip(*(column.to_pylist() for column in batch.columns)):
                digests = [xxh3_128_digest(text[i : i + min_bytes]) for i in range(suffixes)]
                columns = [pa.array([piece] * suffixes, pa.binary()), pa.array(range(suffixes), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(digests, pa.binary())], ["piece", "offset", "repeat"]
                )

    cut = texts.select("piece", "suffixes", "text").mapInArrow(windows, "piece binary, offset int, repeat binary")
    repeated = staged(cut.groupBy("repeat").count().where("count > 1").select("repeat"), "repeated-windows")
    return cut.join(repeated, "repeat").select(
        "piece", "offset", F.lit(min_bytes).alias("length"), "repeat", F.lit(None).cast("binary").alias("within")
    )


def _find(docs: DataFrame, min_bytes: int, group_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The pieces whose key occurs again, in others or in themselves, and the repeats in them."""
    pieces = staged(_cut(docs, min_bytes), "pieces")
    again = pieces.groupBy("key").agg(F.count("*").alias("count"), F.max("loops").alias("loops"))
    again = again.where("count > 1 OR loops").select("key")
    pieces = staged(pieces.join(again, "key", "left_semi"), "shared-pieces")

    different = staged(
        pieces.groupBy("key", "piece", "suffixes", "loops").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("at")
        ),
        "different-pieces",
    )
    length = F.col("suffixes") + F.lit(min_bytes - 1)
    copied = different.where("copies > 1").select(
        "piece", F.lit(0).alias("offset"), length.alias("length"), F.col("piece").alias("repeat"),
        F.lit(None).cast("binary").alias("within"),
    )
    groups = different.groupBy("key").agg(
        F.count("*").alias("members"), F.sum(length).alias("size"), F.max("loops").alias("any_loops")
    )
    wanted = (
        different.join(groups.where("members > 1 OR any_loops"), "key")
        .groupBy("at.row")
        .agg(F.collect_list(F.struct("key", "piece", "suffixes", "size", "at.start")).alias("wanted"))
    )
    texts = _with_row(docs).join(wanted, "row").select("text", "wanted")
    cut = F.transform(
        "wanted",
        lambda w: w.withField("text", F.substring("text", (w["start"] + 1).cast("int"), w["suffixes"] + F.lit(min_bytes - 1))),
    )
    texts = staged(texts.select(F.inline(cut)), "piece-texts")
    repeats = _scan_groups(texts.where(F.col("size") <= group_bytes), min_bytes, group_bytes)
    large = texts.where(F.col("size") > group_bytes)
    if not large.isEmpty():
        repeats = repeats.union(_compare_windows(large, min_bytes))
    return pieces, copied.union(repeats)


def repeat_groups(docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(repeat, length, within, doc_id, start): every occurrence of the corpus's maximal repeats.

    A repeat is a string of at least ``min_bytes`` bytes that occurs at several
    places, in one document or in many, and is longest there: its occurrences do not
    all follow the same byte, nor precede the same. Strings are compared in UTF-8
    and never span documents. An occurrence is listed with the longest repeat that starts
    there; ``within`` names the next shorter one that begins it, whose occurrences
    are its own and those of all repeats within it. A passage of more than about twice
    ``min_bytes`` is listed as a chain of overlapping repeats. Null and empty
    texts have none. Other columns than ``doc_id`` and ``text`` are not read.
    """
    pieces, repeats = _find(docs, min_bytes, group_bytes)
    ids = _with_row(docs).select("row", "doc_id").distinct()
    return (
        pieces.join(repeats, "piece")
        .join(ids, "row")
        .select("repeat", "length", "within", "doc_id", (F.col("start") + F.col("offset")).alias("start"))
    )


def _covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans with overlapping and touching ones united."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return starts[first], ends[np.append(first[1:] - 1, len(ends) - 1)]


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256): one row for each row of ``docs``.

    Every byte goes that lies in a string of ``min_bytes`` bytes which also starts
    anywhere else, in the same document or another. All occurrences go, the first
    one too. ``kept`` holds what remains as UTF-8 bytes, in which characters can be cut
    where a repeat ends within one. Null counts as empty. Rows that share id and text
    are repeats of each other. Other columns are not read.
    """
    pieces, repeats = _find(docs, min_bytes, group_bytes)
    by_piece = staged(
        repeats.groupBy("piece").agg(F.collect_list(F.struct("offset", "length")).alias("spans")), "repeats"
    )
    found = (
        pieces.join(by_piece, "piece")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "spans")).alias("found"))
        .select(
            "row",
            F.flatten(F.transform("found", lambda p: F.transform(p["spans"], lambda s: p["start"] + s["offset"]))).alias("starts"),
            F.flatten(F.transform("found", lambda p: F.transform(p["spans"], lambda s: s["length"]))).alias("lengths"),
        )
    )

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, lengths in zip(*batch.columns):
                text, kept, gone, spans = text.as_py(), text.as_py(), 0, 0
                if starts.is_valid:
                    begin = starts.values.to_numpy()
                    begin, end = _covered(begin, begin + lengths.values.to_numpy())
                    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
                    gone, spans = int((end - begin).sum()), len(begin)
                rows.append((doc_id.as_py(), len(text), gone, spans, kept, sha256(kept).hexdigest()))
            types = [*[pa.int64()] * 4, pa.binary(), pa.string()]
            yield _table(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"], types)

    texts = _with_row(docs).join(found, "row", "left").select("doc_id", "text", "starts", "lengths")
    return texts.mapInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
