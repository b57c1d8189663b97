"""Queries over scored rows and stored metrics documents.

Scored rows repeat when a write was retried; every query here first keeps one
row per (run_id, ID). Single-run queries evaluate the run named by
``REPORTED_RUN``; the by-run queries evaluate every run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.formatting import accuracy_percent, accuracy_text, round_accuracy
from roadlake.lake import new_workspace
from roadlake.operators import evaluation as ev
from roadlake.sources import metrics_docs
from roadlake.plans.tables import documents, predictions, silver_rows, with_silver

# The model run the single-run reports describe.
REPORTED_RUN = "rf-20250103-7c1e4a"


def _run(spark: SparkSession, tables_dir: str, run_id: str = REPORTED_RUN) -> DataFrame:
    return ev.distinct_scored(predictions(spark, tables_dir), run_id, labeled_only=True)


def _all_runs(spark: SparkSession, tables_dir: str, labeled_only: bool = False) -> DataFrame:
    return ev.distinct_scored(predictions(spark, tables_dir), labeled_only=labeled_only)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (Severity, prediction) pairs of one run and their counts."""
    return ev.confusion_counts(_run(spark, tables_dir))


def confusion_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's confusion grid: a row per actual class, pred_1 to pred_4."""
    return ev.confusion_pivot(ev.confusion_counts(_run(spark, tables_dir)))


def metrics_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's metrics document: rounded accuracy and sorted cells."""
    return ev.metrics_document(ev.confusion_counts(_run(spark, tables_dir)))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's unrounded accuracy over its labeled rows."""
    return ev.accuracy(_run(spark, tables_dir))


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows, correct rows and accuracy of every run."""
    return ev.accuracy_by_run(_all_runs(spark, tables_dir))


def confusion_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (run, Severity, prediction) cells and their counts."""
    return ev.confusion_counts(_all_runs(spark, tables_dir, labeled_only=True), by=["run_id"])


def metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics document of every run."""
    return ev.metrics_by_run(_all_runs(spark, tables_dir))


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's majority class and its share, the floor a model must beat."""
    return ev.majority_baseline(_all_runs(spark, tables_dir, labeled_only=True))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's accuracy over the months in which the scored accidents happened."""
    return ev.accuracy_by_month(_all_runs(spark, tables_dir, labeled_only=True), silver_rows(spark, tables_dir))


def class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class of every run."""
    return ev.class_scores(confusion_by_run(spark, tables_dir))


def read_metrics(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Confusion cells of every readable stored document, as rows.

    The ids of unreadable documents are written to the ``rejects`` folder, by default
    a new one below the shared folder; its path and their number are logged.
    """
    docs = documents(spark, tables_dir)
    metrics_docs.report_unreadable(docs, rejects or new_workspace(spark, "metrics-rejects"))
    return metrics_docs.document_cells(docs).select(
        "doc_id",
        "run_id",
        "accuracy",
        F.col("Severity").cast("int").alias("Severity"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("count").cast("long").alias("count"),
    )


def metrics_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and actual class: accuracy text and pred_1 to pred_4 counts."""
    return ev.dashboard_grid(metrics_docs.document_cells(documents(spark, tables_dir)))


def format_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable document's accuracy rounded, as text and as a percentage."""
    acc = metrics_docs.document_accuracy(documents(spark, tables_dir)).where("accuracy IS NOT NULL")
    rounded = round_accuracy("accuracy", 4)
    return acc.select(
        "doc_id",
        rounded.alias("accuracy"),
        accuracy_text("accuracy", 4).alias("accuracy_text"),
        accuracy_percent(rounded).alias("accuracy_pct"),
    )


# DuckDB SQL stating each query over the scored rows and documents, for tests.
_DISTINCT_SCORED_SQL = (
    "SELECT run_id, ID, any_value(Severity) AS Severity, any_value(prediction) AS prediction "
    "FROM severity_predictions GROUP BY run_id, ID"
)
_RUN_SQL = f"SELECT * FROM ({_DISTINCT_SCORED_SQL}) d WHERE run_id = '{REPORTED_RUN}' AND Severity IS NOT NULL"
_CELLS_SQL = f"SELECT Severity, prediction, count(*) AS count FROM ({_RUN_SQL}) r GROUP BY Severity, prediction"

CONFUSION_COUNTS_SQL = _CELLS_SQL
CONFUSION_PIVOT_SQL = f"""
SELECT Severity,
  CAST(coalesce(sum(count) FILTER (prediction = 1.0), 0) AS BIGINT) AS pred_1,
  CAST(coalesce(sum(count) FILTER (prediction = 2.0), 0) AS BIGINT) AS pred_2,
  CAST(coalesce(sum(count) FILTER (prediction = 3.0), 0) AS BIGINT) AS pred_3,
  CAST(coalesce(sum(count) FILTER (prediction = 4.0), 0) AS BIGINT) AS pred_4
FROM ({_CELLS_SQL}) c GROUP BY Severity
"""
ACCURACY_SQL = f"""
SELECT CAST(count(*) FILTER (prediction = Severity) AS DOUBLE) / NULLIF(count(*), 0) AS accuracy FROM ({_RUN_SQL}) r
"""
METRICS_DOCUMENT_SQL = f"""
SELECT round(CAST(sum(count) FILTER (prediction = Severity) AS DECIMAL(38, 10)) / NULLIF(sum(count), 0), 4)::DOUBLE
         AS accuracy,
       coalesce(list({{'Severity': Severity, 'prediction': prediction, 'count': count}}
                     ORDER BY Severity, prediction), []) AS confusion_matrix
FROM ({_CELLS_SQL}) c
"""
ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(Severity) AS rows, count(*) FILTER (prediction = Severity) AS correct,
       CAST(count(*) FILTER (prediction = Severity) AS DOUBLE) / NULLIF(count(Severity), 0) AS accuracy
FROM ({_DISTINCT_SCORED_SQL}) d GROUP BY run_id
"""
CONFUSION_BY_RUN_SQL = f"""
SELECT run_id, Severity, prediction, count(*) AS count FROM ({_DISTINCT_SCORED_SQL}) d
WHERE Severity IS NOT NULL GROUP BY run_id, Severity, prediction
"""
METRICS_BY_RUN_SQL = f"""
SELECT run_id,
  round(CAST(sum(count) FILTER (prediction = Severity) AS DECIMAL(38, 10))
        / NULLIF(sum(count) FILTER (Severity IS NOT NULL), 0), 4)::DOUBLE AS accuracy,
  coalesce(list({{'Severity': Severity, 'prediction': prediction, 'count': count}} ORDER BY Severity, prediction)
           FILTER (Severity IS NOT NULL), []) AS confusion_matrix
FROM (SELECT run_id, Severity, prediction, count(*) AS count FROM ({_DISTINCT_SCORED_SQL}) d
      GROUP BY run_id, Severity, prediction) c
GROUP BY run_id
"""
MODEL_DRIFT_SQL = with_silver(f"""
SELECT run_id, year, month, count(*) AS rows, count(*) FILTER (prediction = Severity) AS correct,
       CAST(count(*) FILTER (prediction = Severity) AS DOUBLE) / count(*) AS accuracy
FROM ({_DISTINCT_SCORED_SQL}) d
LEFT JOIN (SELECT ID, any_value(year) AS year, any_value(month) AS month FROM silver WHERE year IS NOT NULL
           GROUP BY ID HAVING count(DISTINCT year * 12 + month) = 1) dated USING (ID)
WHERE Severity IS NOT NULL GROUP BY run_id, year, month
""")
CLASS_SCORES_SQL = f"""
SELECT *, correct / CAST(NULLIF(predicted, 0) AS DOUBLE) AS precision, correct / CAST(NULLIF(actual, 0) AS DOUBLE) AS recall,
       2.0::DOUBLE * correct / (actual + predicted) AS f1
FROM (SELECT run_id, class, CAST(sum(a) AS BIGINT) AS actual, CAST(sum(p) AS BIGINT) AS predicted,
             CAST(sum(c) AS BIGINT) AS correct
      FROM (SELECT run_id, Severity::DOUBLE AS class, 1 AS a, 0 AS p, CAST(prediction = Severity AS INTEGER) AS c
            FROM ({_DISTINCT_SCORED_SQL}) d WHERE Severity IS NOT NULL
            UNION ALL
            SELECT run_id, prediction, 0, 1, 0 FROM ({_DISTINCT_SCORED_SQL}) d WHERE Severity IS NOT NULL) sides
      GROUP BY run_id, class) sums
"""
MAJORITY_BASELINE_SQL = f"""
SELECT run_id, arg_max(Severity, count * 100000 - Severity) AS majority,
       CAST(max(count) AS DOUBLE) / sum(count) AS share
FROM (SELECT run_id, Severity, count(*) AS count FROM ({_DISTINCT_SCORED_SQL}) d
      WHERE Severity IS NOT NULL GROUP BY run_id, Severity) c
GROUP BY run_id
"""
_DOCUMENT_SHAPE = (
    "'{\"accuracy\": \"DOUBLE\", \"confusion_matrix\": "
    "[{\"Severity\": \"INTEGER\", \"prediction\": \"DOUBLE\", \"count\": \"BIGINT\"}]}'"
)
_READABLE_SQL = f"""
SELECT doc_id, run_id, json_transform(trim(body, ' ' || chr(9) || chr(10) || chr(13)), {_DOCUMENT_SHAPE}) AS doc
FROM metrics_documents
WHERE json_valid(trim(body, ' ' || chr(9) || chr(10) || chr(13)))
  AND json_type(trim(body, ' ' || chr(9) || chr(10) || chr(13))) = 'OBJECT'
"""
_DOC_CELLS_SQL = f"""
SELECT doc_id, run_id, CASE WHEN isnan(doc.accuracy) THEN NULL ELSE doc.accuracy END AS accuracy,
       cell.Severity AS Severity, cell.prediction AS prediction, cell.count AS count
FROM (SELECT doc_id, run_id, doc, unnest(doc.confusion_matrix) AS cell FROM ({_READABLE_SQL}) r) u
"""
READ_METRICS_SQL = _DOC_CELLS_SQL
METRICS_DASHBOARD_SQL = f"""
SELECT doc_id, run_id, Severity,
  CASE WHEN accuracy IS NULL THEN NULL ELSE printf('%.2f%%', round(accuracy * 100, 2)) END AS accuracy_pct,
  CAST(coalesce(sum(count) FILTER (prediction = 1.0), 0) AS BIGINT) AS pred_1,
  CAST(coalesce(sum(count) FILTER (prediction = 2.0), 0) AS BIGINT) AS pred_2,
  CAST(coalesce(sum(count) FILTER (prediction = 3.0), 0) AS BIGINT) AS pred_3,
  CAST(coalesce(sum(count) FILTER (prediction = 4.0), 0) AS BIGINT) AS pred_4
FROM ({_DOC_CELLS_SQL}) c GROUP BY doc_id, run_id, Severity, accuracy
"""
FORMAT_ACCURACY_SQL = f"""
SELECT doc_id, a AS accuracy, printf('%.4f', a) AS accuracy_text, printf('%.2f%%', a * 100) AS accuracy_pct
FROM (SELECT doc_id, round(doc.accuracy, 4) AS a FROM ({_READABLE_SQL}) r
      WHERE doc.accuracy IS NOT NULL AND NOT isnan(doc.accuracy)) d
"""
