"""Evaluating severity predictions: confusion cells, accuracy, documents, grids.

Scored rows may repeat (retried writes repeat a row exactly), so every
evaluation first keeps one row per (run_id, ID). Cells are then a grouped count
whose partial step runs in each task; documents collect the cells of one run,
whose number is bounded by the number of classes squared, never by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.formatting import accuracy_percent, round_accuracy

# Predicted classes laid out as grid columns pred_1 .. pred_4.
GRID_CLASSES = (1, 2, 3, 4)


def distinct_scored(predictions: DataFrame, run_id: str | None = None, labeled_only: bool = False) -> DataFrame:
    """One row per (run_id, ID) with its label and prediction.

    Rows equal in run_id and ID are copies of one retried write, so keeping
    any one of them is exact, and filters on their values may run before the
    deduplication. The shuffle is keyed by (run_id, ID), which spreads even a
    run holding most rows evenly over all tasks.
    """
    rows = predictions.select("run_id", "ID", "Severity", "prediction")
    if run_id is not None:
        rows = rows.where(F.col("run_id") == F.lit(run_id))
    if labeled_only:
        rows = labeled(rows)
    return rows.dropDuplicates(["run_id", "ID"])


def labeled(df: DataFrame) -> DataFrame:
    """Rows whose actual class is known."""
    return df.where(F.col("Severity").isNotNull())


def _correct(label: str = "Severity", pred: str = "prediction") -> Column:
    return F.col(pred) == F.col(label).cast("double")


def confusion_counts(scored: DataFrame, label: str = "Severity", pred: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows per observed (actual, predicted) pair; pairs never seen are absent."""
    return (
        scored.where(F.col(label).isNotNull())
        .groupBy(*by, label, pred)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sort_confusion(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells ascending by actual, then predicted class."""
    return cells.orderBy(*by, "Severity", "prediction")


def accuracy(scored: DataFrame, label: str = "Severity", pred: str = "prediction") -> DataFrame:
    """One row: share of labeled rows predicted correctly; null without rows."""
    rows = scored.where(F.col(label).isNotNull())
    return rows.agg(
        (F.count_if(_correct(label, pred)) / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("accuracy")
    )


def accuracy_by_run(scored: DataFrame) -> DataFrame:
    """Per run: labeled rows, correct rows and their ratio (null without labels)."""
    is_labeled = F.col("Severity").isNotNull()
    return scored.groupBy("run_id").agg(
        F.count_if(is_labeled).alias("rows"),
        F.count_if(is_labeled & _correct()).alias("correct"),
    ).select(
        "run_id",
        "rows",
        "correct",
        (F.col("correct") / F.nullif(F.col("rows"), F.lit(0))).alias("accuracy"),
    )


def accuracy_by_month(scored: DataFrame, silver: DataFrame) -> DataFrame:
    """Per run and month of the accidents: labeled rows, correct rows and their ratio.

    ``scored`` has one row per run and ID, and ``silver`` tells when the report of an ID
    happened. The month is null where no dated report has the ID, or where reports
    of different months share it.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    months = (
        silver.where("year IS NOT NULL")
        .groupBy("ID")
        .agg(F.min(month).alias("at"), F.max(month).alias("latest"))
        .where("at = latest")
        .select("ID", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"))
    )
    return (
        labeled(scored)
        .join(months, "ID", "left")
        .groupBy("run_id", "year", "month")
        .agg(F.count("*").alias("rows"), F.count_if(_correct()).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("rows"))
    )


def class_scores(cells: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every class of each run, from its confusion cells.

    A class has a row if it occurs as an actual or as a predicted one. Precision is null
    for a class never predicted, recall for one that never occurred.
    """
    hits, none = F.when(_correct(), F.col("count")).otherwise(0), F.lit(0)
    sides = F.array(
        F.struct(F.col("Severity").cast("double").alias("class"), F.col("count").alias("actual"),
                 none.alias("predicted"), hits.alias("correct")),
        F.struct(F.col("prediction").alias("class"), none.alias("actual"),
                 F.col("count").alias("predicted"), none.alias("correct")),
    )
    sums = labeled(cells).select("run_id", F.inline(sides)).groupBy("run_id", "class").agg(
        *[F.sum(c).alias(c) for c in ("actual", "predicted", "correct")]
    )
    return sums.select(
        "*",
        (F.col("correct") / F.nullif("predicted", none)).alias("precision"),
        (F.col("correct") / F.nullif("actual", none)).alias("recall"),
        (2 * F.col("correct") / (F.col("actual") + F.col("predicted"))).alias("f1"),
    )


def cells_with_accuracy(cells: DataFrame) -> DataFrame:
    """Sorted confusion cells, each carrying the accuracy of all cells.

    The window spans the cells of one evaluation, at most classes squared
    rows, so the single partition it needs stays tiny.
    """
    everything = Window.partitionBy()
    diagonal = F.when(_correct(), F.col("count")).otherwise(F.lit(0))
    return sort_confusion(
        cells.select(
            "Severity",
            "prediction",
            "count",
            (F.sum(diagonal).over(everything) / F.sum("count").over(everything)).alias("accuracy"),
        )
    )


def _document_aggs(cells_labeled: Column) -> list[Column]:
    diagonal = F.when(cells_labeled & _correct(), F.col("count")).otherwise(F.lit(0))
    total = F.when(cells_labeled, F.col("count"))
    cell = F.struct(
        F.col("Severity").cast("int").alias("Severity"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("count").cast("long").alias("count"),
    )
    return [
        round_accuracy(F.sum(diagonal) / F.nullif(F.sum(total), F.lit(0)), 4).alias("accuracy"),
        F.sort_array(F.collect_list(F.when(cells_labeled, cell))).alias("confusion_matrix"),
    ]


def metrics_document(cells: DataFrame) -> DataFrame:
    """One row: accuracy rounded half-up to 4 places and the sorted cell list.

    Without cells, accuracy is null and the list is empty.
    """
    return cells.agg(*_document_aggs(F.col("Severity").isNotNull()))


def metrics_by_run(scored: DataFrame) -> DataFrame:
    """The metrics document of every run; runs without labels get null and []."""
    cells = scored.groupBy("run_id", "Severity", "prediction").agg(F.count(F.lit(1)).alias("count"))
    return cells.groupBy("run_id").agg(*_document_aggs(F.col("Severity").isNotNull()))


def majority_baseline(scored: DataFrame) -> DataFrame:
    """Per run: most frequent labeled class (ties to the smaller) and its share."""
    per_class = labeled(scored).groupBy("run_id", "Severity").agg(F.count(F.lit(1)).alias("count"))
    best = F.max(F.struct(F.col("count"), (-F.col("Severity")).alias("neg_class")))
    return per_class.groupBy("run_id").agg(
        best.alias("best"), F.sum("count").alias("rows")
    ).select(
        "run_id",
        (-F.col("best.neg_class")).cast("int").alias("majority"),
        (F.col("best.count") / F.col("rows")).alias("share"),
    )


def confusion_pivot(cells: DataFrame, keys: Sequence[str] = (), classes: Sequence[int] = GRID_CLASSES) -> DataFrame:
    """One row per actual class: pred_<c> counts for each listed predicted class.

    Missing cells are 0; repeated cells add up; predictions outside
    ``classes`` are left out, but their actual class still gets a row.
    """
    columns = [
        F.coalesce(
            F.sum(F.when(F.col("prediction") == F.lit(float(c)), F.col("count"))), F.lit(0)
        ).cast("long").alias(f"pred_{c}")
        for c in classes
    ]
    return cells.groupBy(*keys, "Severity").agg(*columns)


def dashboard_grid(cells: DataFrame) -> DataFrame:
    """Per document and actual class: accuracy text and the confusion grid row."""
    grid = confusion_pivot(
        cells.withColumn("accuracy_pct", accuracy_percent("accuracy")),
        keys=["doc_id", "run_id", "accuracy_pct"],
    )
    return grid.select(
        "doc_id", "run_id", "Severity", "accuracy_pct", *[f"pred_{c}" for c in GRID_CLASSES]
    )
