"""Token ids of a corpus as compact binary blocks, in document order.

A block holds whole documents. Its token ids are replaced by their frequency
rank within the block, so common tokens take one byte and all others rarely more
than two. As in group-varint and Stream VByte coding, the bytes of the values
stand in one stream and their lengths, two bits each, in another, which lets
numpy decode a whole block by table lookup.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlake.llm.caching import BoundedCache
from roadlake.llm.staging import small_batches

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 18
BLOCK_SCHEMA = """shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>,
    ids_by_rank binary, control binary, data binary"""

#: For each control byte, the lengths in bytes of its four values.
LENGTHS = np.array([[(byte >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)
#: For each length, the bits that belong to the value.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids in order of falling frequency, the control bytes and the data bytes of a block."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    ranks = np.zeros(len(counts), np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    values = ranks[ids]
    sizes = np.ones(-(-len(values) // 4) * 4, np.uint8)
    width = 1
    while len(by_rank) > 1 << 8 * width:
        sizes[: len(values)] += values >= 1 << 8 * width
        width += 1
    octets = values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    data = octets[np.arange(width) < sizes[: len(values), None]]
    first, second, third, fourth = (sizes[i::4] - 1 for i in range(4))
    control = first | second << 2 | third << 4 | fourth << 6
    return by_rank.tobytes(), control.tobytes(), data.tobytes()


def decode(ids_by_rank: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    words = np.lib.stride_tricks.as_strided(padded, (max(0, len(padded) - 3), 4), (1, 1))
    values = words[starts].view("<u4").reshape(-1) & MASKS[sizes]
    return np.frombuffer(ids_by_rank, "<u4")[values]


#: The splitting rule of byte-level BPE files.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
_LATIN_TEXT = re.compile("[\n\t -~¡-ɏ]*")
#: A word with the marks that end a clause, of which no special token consists.
_CLAUSE_END = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]+)")
#: Words whose ids a worker keeps, twice as many at most. In natural text most of the time goes into rare words.
KNOWN_WORDS = 300_000


def _byte_letters() -> list[str]:
    """What stands for each byte in a byte-level vocabulary: a visible character itself, others one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in seen else next(others)) for byte in range(256)]


class TextEncoder:
    """Encodes texts with a byte-level BPE of the ``tokenizers`` library.

    Such a tokenizer never joins characters across the start of a space that
    follows something other than white space. Texts are therefore cut there, and
    what stands between is encoded once and kept in a bounded cache. Latin words
    go straight to the library's BPE model. Texts with white space before a
    space, special tokens and other scripts go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._pieces = BoundedCache(lambda word: self._encode_piece(word, ""), 25_000)
        self._words = BoundedCache(self._encode_word, KNOWN_WORDS)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *later = text.split(" ")
        if not later:
            return self._encode(text)
        last = later.pop()
        parts = [self._pieces[first], *map(self._words.__getitem__, later)]
        if first and first[-1].isspace() or None in parts:
            return self._encode(text)
        return b"".join(parts) + self._encode_piece(last, " ")

    def _encode_word(self, word: str) -> bytes | None:
        """Encode what stands between two spaces; None if it ends in white space and so depends on what follows."""
        return None if not word or word[-1].isspace() else self._encode_piece(word, " ")

    def _encode_piece(self, word: str, space: str) -> bytes:
        """Encode characters without a space between them, after ``space``."""
        text = space + word
        if _LATIN_WORD.fullmatch(word):
            if word.isascii():
                letters = self._letters[32] + word if space else word
            else:
                letters = "".join([self._letters[byte] for byte in text.encode()])
            return _little_endian([token.id for token in self._model.tokenize(letters)])
        if ended := _CLAUSE_END.fullmatch(word):
            known = self._words if space else self._pieces
            return known[ended[1]] + self._pieces[ended[2]]
        if not _LATIN_TEXT.fullmatch(word) or any(special in word for special in self._special):
            return self._encode(text)
        parts = PIECES.findall(text)
        if len(parts) < 2:
            return self._encode(text)
        return b"".join([self._encode_part(part) for part in parts])

    def _encode_part(self, part: str) -> bytes:
        known = self._words[part[1:]] if part[0] == " " else self._pieces[part]
        return self._encode(part) if known is None else known

    def _encode(self, text: str) -> bytes:
        return _little_endian(self._tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, which knows the words of the tasks before."""
    return TextEncoder(path)


def _little_endian(ids: Iterable[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


def write_tokens(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the token ids of every text, each followed by ``end_id``, as blocks below ``path``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library; it
    is shipped to the executors. Documents are written in ascending order of
    doc_id, null ids first and equal ids in order of their text. Null and empty
    texts have the end id only. Other columns are not read. The blocks are rows
    of a Parquet table, so any storage that Spark can write will hold them, and a
    repeated task leaves no half-written file behind.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rpartition("/")[2]
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            lengths = [len(part) // 4 for part in parts]
            row = [shard, start, len(ids), doc_ids, lengths, *encode(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES)], _NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                parts.append(encoder.encode(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    doc_ids, parts, start, size = [], [], start + size, 0
        if parts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path, compression="zstd")


_NAMES = ["shard", "start", "n_tokens", "doc_ids", "lengths", "ids_by_rank", "control", "data"]
_TYPES = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 3]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document written below ``path``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the ids
    of all documents before this one. To know it, every task gets the sizes of
    all shards, one number for each task that wrote.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, count, doc_ids, lengths, *coded = (column[row].as_py() for column in batch.columns)
                ids = decode(*coded, count).astype("<u4").tobytes()
                ends = np.cumsum(np.array(lengths, np.int64))
                starts = ends - lengths
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(starts + start), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    return (
        blocks.join(F.broadcast(bases), "shard")
        .select(F.col("base") + F.col("start"), "n_tokens", "doc_ids", "lengths", "ids_by_rank", "control", "data")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )
