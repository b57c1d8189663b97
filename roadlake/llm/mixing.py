"""Mixing the sources of a corpus to target weights by balanced sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.staging import staged

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: The mix has this share of all words, and no document occurs more often than MAX_COPIES times.
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: Documents that one task balances at once.
GROUP_ROWS = 20_000
#: Documents of each source that wait for the landing, beside the two that the flight leaves.
LANDING = 10
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """(source, documents, source_size, target): how many words the mix takes from each source.

    The words are shared by weight. A source whose share exceeds ``max_copies``
    times its size stops there, and the others share the excess by weight. The
    sources that stop are those with the smallest size for their weight, which
    sums over the sources in that order find without repeated rounds. The table
    has one row for each source, so one task orders it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    level = (F.col("total") - F.col("stopped")) / F.col("open")
    return (
        sources.withColumns({"weight": weight.cast("double"), "most": F.col("source_size") * F.lit(float(max_copies))})
        .withColumns(
            {
                "total": F.sum("source_size").over(everything) * share,
                "stopped": F.sum("most").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                - F.col("most"),
                "open": F.sum("weight").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
            }
        )
        .withColumn("level", F.when(F.col("most") > level * F.col("weight"), level))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "documents", "source_size", "target")
    )


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 without changing their sum or the expected total size.

    Three undecided documents at a time move along the one direction that keeps
    both sums, up or down at random so that no chance changes on average, until
    one of them is decided. At most two stay undecided.
    """
    p, s = chances.tolist(), sizes.tolist()
    draws = iter(rng.random(len(p)).tolist())
    open_now: list[int] = []
    for new in range(len(p)):
        if 0 < p[new] < 1:
            open_now.append(new)
        if len(open_now) < 3:
            continue
        a, b, c = open_now
        way = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(way):
            way = (1, -1, 0)
        up = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(open_now, way) if w)
        down = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(open_now, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        for i, w in zip(open_now, way):
            p[i] += step * w
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(round(p[i]))
        open_now = [i for i in open_now if 0 < p[i] < 1]
    return np.array(p)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the few documents left so that total size and number come nearest to what is expected."""
    left = np.flatnonzero((chances > 0) & (chances < 1))
    choices = np.array(list(product((0.0, 1.0), repeat=len(left))))
    off_words = np.abs(choices @ sizes[left] - chances[left] @ sizes[left])
    off_documents = np.abs(choices.sum(axis=1) - chances[left].sum())
    chances[left] = choices[np.argmin(off_words + off_documents)]
    return chances


def _balance(units: DataFrame, groups: int, last: bool) -> DataFrame:
    """One level of flights: each source's undecided documents in so many groups."""

    def balanced(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
        sizes = rows["size"].to_numpy(np.float64)
        rng = np.random.default_rng(abs(int(rows["draw"].iloc[0])))
        chances = rows["chance"].to_numpy(np.float64).copy()
        flying = rng.permutation(len(rows)) >= (LANDING if last else 0)
        chances[flying] = flight(chances[flying], sizes[flying], rng)
        return rows.assign(chance=land(chances, sizes) if last else chances)

    per_group = units.withColumn("part", F.pmod("draw", F.lit(groups)))
    return per_group.groupBy("source", "part").applyInPandas(balanced, per_group.schema).drop("part")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): one row for each row of ``docs``.

    ``size`` is the number of words, 0 for null and empty texts. ``copies`` is
    how often the mix takes the document: the whole part of target /
    source_size for sure, and once more by the cube method. Documents without a
    source form a source of their own, last in the order. Columns other than
    ``doc_id``, ``source`` and ``text`` are not read.

    A source's documents are dealt to groups of bounded size by a hash of their
    id, so that a source with a third of all rows is spread over many tasks.
    Each group's flight leaves two documents undecided at most. These meet in
    ever fewer groups. The last two of a source and ten picked at random are
    settled by the landing, which tries every choice among them.
    The draws depend on ids and sizes alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))
    sized = staged(sized, "sizes")
    targets = staged(source_targets(sized, weights, share, max_copies), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(ratio).alias("whole"),
        (ratio - F.floor(ratio)).alias("chance"),
        F.xxhash64("doc_id", "size", F.lit("mix")).alias("draw"),
    )
    decided = []
    rows = targets.agg(F.max("documents")).first()[0] or 0
    while rows:
        groups = math.ceil(rows / GROUP_ROWS)
        known = staged(_balance(known, groups, last=groups == 1), "balanced")
        decided.append(known.where("chance IN (0, 1)"))
        known = known.where("chance NOT IN (0, 1)")
        rows = 2 * groups if groups > 1 else 0
    result = decided[0] if decided else known
    for level in decided[1:]:
        result = result.union(level)
    copies = (F.col("whole") + F.col("chance")).cast("long").alias("copies")
    return result.select("doc_id", "source", "size", "source_size", "target", copies)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix has them: each as often as it is taken, in the columns of ``docs``.

    Rows that share a doc_id are taken as often as the one that is taken most.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    taken = docs.alias("docs").join(copies.alias("mix"), F.col("docs.doc_id").eqNullSafe(F.col("mix.id")))
    return taken.select("docs.*")
