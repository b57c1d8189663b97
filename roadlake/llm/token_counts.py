"""Token counts of whole texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlake.llm.caching import BoundedCache

TOKEN_LIMIT = 2048


#: Symbols are numbered below this power of two, positions below 2 ** 32.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """How many symbols remain after all merges.

    ``merges`` maps a pair of symbols (left << 20 | right) to the merge's rank
    and the symbol it makes (rank << 20 | symbol). The symbols form a doubly
    linked list. A heap yields the adjacent pair of lowest rank, the leftmost
    first; entries whose pair has since changed are skipped.
    """
    end = len(symbols)
    left, right = list(range(-1, end - 1)), list(range(1, end + 1))
    found = merges.get
    heap = []
    for i in range(end - 1):
        merge = found(symbols[i] << _ID_BITS | symbols[i + 1])
        if merge is not None:
            heap.append(merge << 32 | i)
    heapq.heapify(heap)
    count = end
    while heap:
        entry = heapq.heappop(heap)
        merge, i = entry >> 32, entry & 0xFFFFFFFF
        j = right[i]
        if j == end or symbols[i] < 0 or found(symbols[i] << _ID_BITS | symbols[j]) != merge:
            continue
        count -= 1
        symbols[i] = merge & _ID_MASK
        symbols[j] = -1
        k = right[i] = right[j]
        if k != end:
            left[k] = i
            merge = found(symbols[i] << _ID_BITS | symbols[k])
            if merge is not None:
                heapq.heappush(heap, merge << 32 | i)
        k = left[i]
        if k >= 0:
            merge = found(symbols[k] << _ID_BITS | symbols[i])
            if merge is not None:
                heapq.heappush(heap, merge << 32 | k)
    return count


class TokenCounter:
    """Counts a text's tokens as the tokenizer of a ``tokenizers`` BPE file would give them.

    Normalizing and splitting into words follow the file's own rules. Counts of
    words between spaces are kept in a bounded cache.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._merges = {
            ids[a] << _ID_BITS | ids[b]: rank << _ID_BITS | ids[a + b] for rank, (a, b) in enumerate(pairs)
        }
        end = model.get("end_of_word_suffix") or ""
        self._inner = {symbol: i for symbol, i in ids.items() if len(symbol) == 1}
        self._last = {symbol: ids[symbol + end] for symbol in self._inner if symbol + end in ids}
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._tokenizer = Tokenizer.from_file(path)
        self._words = BoundedCache(self._count_word)
        self._chunks = BoundedCache(self._count_chunk)

    def count(self, text: str) -> int:
        return sum(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def _count_chunk(self, chunk: str) -> int:
        """Tokens of a run of characters without spaces; a special token's text in it is one token."""
        for special in self._special:
            if special in chunk:
                parts = chunk.split(special)
                return len(parts) - 1 + sum(map(self._count_chunk, parts))
        if not chunk:
            return 0
        tokenizer = self._tokenizer
        words = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(chunk))
        return sum(self._words[word] for word, _ in words)

    def _count_word(self, word: str) -> int:
        symbols = [self._inner[c] for c in word[:-1] if c in self._inner]
        if word[-1] in self._last:
            symbols.append(self._last[word[-1]])
        return merged_length(symbols, self._merges)


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter, kept with its caches from task to task."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): one row for each row of ``docs``.

    ``tokenizer_file`` is a BPE file of the ``tokenizers`` library whose splitting
    drops white space; it is shipped to the executors. ``n_bytes`` is the text's
    length in UTF-8. Null and empty texts have no tokens. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rpartition("/")[2]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(SparkFiles.get(name))
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (
        docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text)
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
