"""Reading stored metrics documents, readable and not."""

from __future__ import annotations

from roadlake.operators import evaluation as ev
from roadlake.plans import evaluation_queries
from roadlake.sources import metrics_docs

# Made-up documents for the test: indented, one-line, NaN, cut off, empty, blank, null.
BODIES = [
    (1, "r", '{\n  "confusion_matrix": [{"prediction": 2.0, "Severity": 1, "count": 3}],\n  "accuracy": 0.86545\n}'),
    (2, "r", '\n {"accuracy": NaN, "extra": 1, "confusion_matrix": [{"Severity": 2, "prediction": 2.0, "count": 4},'
             ' {"Severity": 2, "prediction": 2.0, "count": 1}, {"Severity": 2, "prediction": 5.0, "count": 9}]} \n'),
    (3, "r", '{"accuracy": 0.5, "confusion_matrix": [{"Severity": 1'),
    (4, "r", ""),
    (5, "r", "   "),
    (6, "r", None),
    (7, "r", '{"accuracy": 0.5}'),
    (8, "r", '{"accuracy": 0.25, "confusion_matrix": []}'),
    (9, "r", "[1, 2]"),
    (10, "r", '{"accuracy": 0.5}] junk'),
    (11, "r", '{"accuracy": 0.5}],[1'),
    (12, "r", '{"accuracy": 0.5}, {"accuracy": 0.5}'),
    (13, "r", '{"accuracy": 0.5},'),
    (14, "r", '{"accuracy": 0.5, "confusion_matrix": [{"Severity": 1}'),
    (15, "r", "0.5"),
]
UNREADABLE = [3, 4, 5, 6, *range(9, 16)]


def _docs(spark):
    return spark.createDataFrame(BODIES, "doc_id bigint, run_id string, body string")


def test_unreadable(spark):
    got = sorted(r["doc_id"] for r in metrics_docs.unreadable_documents(_docs(spark)).collect())
    assert got == UNREADABLE


def test_unreadable_ids_can_be_found(spark, scratch):
    _docs(spark).write.parquet(f"{scratch}/metrics_documents.parquet")
    cells = evaluation_queries.read_metrics(spark, scratch, rejects=f"{scratch}/rejects")
    assert cells.count() == 4
    assert sorted(r["doc_id"] for r in spark.read.parquet(f"{scratch}/rejects").collect()) == UNREADABLE


def test_cells(spark):
    cells = metrics_docs.document_cells(_docs(spark)).collect()
    assert sorted((r["doc_id"], r["Severity"], r["prediction"], r["count"]) for r in cells) == [
        (1, 1, 2.0, 3), (2, 2, 2.0, 1), (2, 2, 2.0, 4), (2, 2, 5.0, 9)
    ]
    assert {r["doc_id"]: r["accuracy"] for r in cells}[2] is None


def test_dashboard(spark):
    grid = ev.dashboard_grid(metrics_docs.document_cells(_docs(spark))).collect()
    got = {(r["doc_id"], r["Severity"]): (r["accuracy_pct"], r["pred_1"], r["pred_2"], r["pred_4"]) for r in grid}
    assert got == {(1, 1): ("86.55%", 0, 3, 0), (2, 2): (None, 0, 5, 0)}


def test_write_and_read_back(spark, scratch):
    doc = ev.metrics_document(
        spark.createDataFrame([(1, 1.0, 3), (2, 1.0, 1)], "Severity int, prediction double, count long")
    )
    metrics_docs.write_metrics(doc, f"{scratch}/m")
    back = metrics_docs.read_metrics(spark, f"{scratch}/m")
    assert back.collect() == doc.collect()
    assert sorted(tuple(r) for r in metrics_docs.cells_of(back).collect()) == [(1, 1.0, 3), (2, 1.0, 1)]


def test_read_indented_document_file(spark, scratch):
    import os

    # Made-up document for the test, written the way a person-facing indented file looks.
    os.makedirs(f"{scratch}/doc", exist_ok=True)
    with open(f"{scratch}/doc/metrics.json", "w") as handle:
        handle.write('{\n  "accuracy": 0.75,\n  "confusion_matrix": [\n    {"Severity": 2, "prediction": 2.0, "count": 3},\n'
                     '    {"Severity": 1, "prediction": 2.0, "count": 1}\n  ]\n}\n')
    doc = metrics_docs.read_metrics(spark, f"{scratch}/doc", multiline=True).first()
    assert doc["accuracy"] == 0.75
    assert [tuple(c) for c in doc["confusion_matrix"]] == [(2, 2.0, 3), (1, 2.0, 1)]
