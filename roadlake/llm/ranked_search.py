"""Ranked search of a corpus for the documents nearest to given texts, by shared terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.staging import staged

#: Documents returned for each item.
TOP = 10
#: Items are searched in blocks of about so many distinct terms, which bounds what every task is given.
BLOCK_TERMS = 50_000
#: Masks whose documents are scored before the best results are looked at again.
STEP = 64

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TO_TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return text.translate(_TO_TERMS).split()


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[int, int | None, Counter]]]:
    """(number, item_id, terms) of the items, a block at a time; no more than a block is on the driver."""
    block, size = [], 0
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary"))
    for number, (item_id, text) in enumerate(texts.toLocalIterator()):
        terms = Counter(text_terms(bytes(text or b"")))
        block.append((number, item_id, terms))
        size += len(terms)
        if size >= block_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def matched_terms(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of the documents with terms: their number, and which of ``codes`` occur how often."""
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                terms = text_terms(memoryview(text.as_buffer()).tobytes()) if text.is_valid else []
                if terms:
                    found = [(known[term], count) for term, count in Counter(terms).items() if term in known]
                    rows.append((doc_id.as_py(), len(terms), [code for code, _ in found], [count for _, count in found]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _MATCHED_TYPES)], ["doc_id", "n", "terms", "counts"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        matched, "doc_id long, n long, terms array<int>, counts array<int>"
    )


_MATCHED_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]


class Postings:
    """Where each term occurs in a block of documents, and what it adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        doc_ids, lengths, terms, counts = batch.columns
        self.size = len(batch)
        self.doc_ids = np.array([2**63 - 1 if d is None else d for d in doc_ids.to_pylist()], np.int64)
        of_doc = np.repeat(np.arange(self.size), np.diff(terms.offsets.to_numpy()))
        term, count = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
        length_share = 25 + 75 * lengths.to_numpy() * documents // all_terms
        parts = weights[term] * (10**9 * count // (1000 * count + 8 * length_share[of_doc]))
        # One number for each pair of term and document, ascending, so that pairs are found by binary search.
        pairs = term * self.size + of_doc
        order = np.argsort(pairs)
        self.pairs, self.parts = pairs[order], parts[order]
        self.starts = np.searchsorted(self.pairs, np.arange(len(weights) + 1) * self.size)
        present = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(present):
            self.most[present] = np.maximum.reduceat(self.parts, self.starts[present])

    def presence(self, terms: np.ndarray) -> np.ndarray:
        """One row for each term, one column for each document: whether it occurs there."""
        found = np.zeros((len(terms), self.size), bool)
        for row, term in zip(found, terms):
            row[self.pairs[self.starts[term] : self.starts[term + 1]] - term * self.size] = True
        return found

    def scores(self, terms: np.ndarray, repeats: np.ndarray, docs: np.ndarray, present: np.ndarray) -> np.ndarray:
        """The scores of some documents, given which terms occur in them."""
        row, column = np.nonzero(present)
        parts = self.parts[np.searchsorted(self.pairs, terms[row] * self.size + docs[column])]
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, column, parts * repeats[row])
        return total


def _masks(presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents grouped by the terms they hold: one document of each group, and every document's group."""
    bits = np.packbits(presence, axis=0)
    width = -(-len(bits) // 8)
    words = np.zeros((presence.shape[1], width * 8), np.uint8)
    words[:, : len(bits)] = bits.T
    masks = words.view(np.uint64)
    keys = masks[:, 0] if width == 1 else np.ascontiguousarray(masks).view(np.dtype((np.void, width * 8)))[:, 0]
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return first, group


def best_documents(
    postings: Postings, terms: np.ndarray, repeats: np.ndarray, best: list[tuple[int, int]], top: int
) -> list[tuple[int, int]]:
    """The ``top`` best of ``best`` and the block's documents, as (-score, doc_id) in ascending order.

    Documents are grouped by the set of terms they hold. No document of a group
    scores more than its terms add at most anywhere in the block. Groups are scored
    in falling order of that sum until none that is left can reach the results.
    """
    terms, repeats = terms[postings.most[terms] > 0], repeats[postings.most[terms] > 0]
    if not len(terms):
        return best
    presence = postings.presence(terms)
    first, group = _masks(presence)
    bounds = (postings.most[terms] * repeats) @ presence[:, first]
    by_bound = np.argsort(-bounds, kind="stable")
    members = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(first)))
    for at in range(0, len(by_bound), STEP):
        least = -best[top - 1][0] if len(best) == top else 1
        step = [g for g in by_bound[at : at + STEP] if bounds[g] >= least]
        if not step:
            break
        docs = np.concatenate([members[ends[g - 1] if g else 0 : ends[g]] for g in step])
        scores = postings.scores(terms, repeats, docs, presence[:, docs])
        good = scores >= least
        found = zip((-scores[good]).tolist(), postings.doc_ids[docs[good]].tolist())
        best = sorted([*best, *found])[:top]
    return best


def _search_block(docs: DataFrame, block: list[tuple[int, int | None, Counter]], top: int) -> DataFrame:
    """(item, item_id, doc_id, score): each task's best documents for each item of the block."""
    codes = {term: code for code, term in enumerate({term for _, _, terms in block for term in terms})}
    matched = staged(matched_terms(docs, codes), "matched-terms")
    documents, all_terms = matched.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(codes), np.int64)
    for term, df in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    items = [
        (number, item_id, np.array([codes[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64))
        for number, item_id, terms in block
    ]
    shared = docs.sparkSession.sparkContext.broadcast((weights, items))

    def ranked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = shared.value
        best = [[] for _ in items]
        for batch in batches:
            if len(batch):
                postings = Postings(batch, weights, documents, all_terms)
                for i, (_, _, terms, repeats) in enumerate(items):
                    best[i] = best_documents(postings, terms, repeats, best[i], top)
        rows = [(*item[:2], doc_id, -score) for item, found in zip(items, best) for score, doc_id in found]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["item", "item_id", "doc_id", "score"]
        )

    return staged(matched.mapInArrow(ranked, "item long, item_id long, doc_id long, score long"), "best-of-tasks")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of ``docs`` for each row of ``items``.

    A term adds to a document's score by its rarity in the corpus and its
    frequency in the document, long documents counting less; terms that an item
    repeats add as often. Equal scores rank by ascending doc_id, null ids last.
    Documents that share no term with an item never rank for it, so null and empty
    texts are neither found nor find anything. Rows that repeat an id rank each for
    itself. Other columns are not read.

    Every document is compared with every item, a block of items at a time; tasks
    send on no more than ``top`` documents for each item.
    """
    found = None
    for block in _item_blocks(items, block_terms):
        best = _search_block(docs, block, top)
        found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    nobody = F.lit(2**63 - 1)
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("item_id", "rank", F.nullif("doc_id", nobody).alias("doc_id"), "score")
    )
