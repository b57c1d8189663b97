"""Metrics documents: accuracy beside a list of confusion cells, stored as JSON.

Stored documents are text: indented or on one line, keys in any order, extra
keys allowed, sometimes cut off, empty or null. A body is readable when, after
surrounding white space, it is one JSON object; a bare NaN reads as a number.
Parsing is a built-in JSON expression over the text column, run in the tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.formatting import finite_or_null
from roadlake.schemas import CELL_SCHEMA, METRICS_SCHEMA

log = logging.getLogger("roadlake")

# Every value is read as text, so one that is no number makes that value null, not the document unreadable.
_BODY_TYPE = (
    "array<struct<accuracy: string, confusion_matrix: array<struct<Severity: string, prediction: string, count: string>>,"
    " `end of body`: boolean>>"
)
_END_OF_BODY = ', {"end of body": true}]'
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed document, null when unreadable) and ``readable``.

    A body is readable when it is one JSON object and nothing else: put before a
    marker in a list, it gives a list of exactly two objects, the marker last.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(_END_OF_BODY)), _BODY_TYPE, _PARSE_OPTIONS)
    parsed = F.get(listed, F.lit(0))
    cells = F.transform(
        parsed["confusion_matrix"],
        lambda cell: F.struct(
            *[cell[f.name].try_cast("double").try_cast(f.dataType).alias(f.name) for f in CELL_SCHEMA.fields]
        ),
    )
    doc = F.struct(parsed["accuracy"].try_cast("double").alias("accuracy"), cells.alias("confusion_matrix"))
    whole = (F.size(listed) == 2) & parsed.isNotNull() & F.get(listed, F.lit(1))["end of body"]
    readable = F.coalesce(whole, F.lit(False))
    return docs.withColumn("readable", readable).withColumn("doc", F.when(F.col("readable"), doc))


def unreadable_documents(docs: DataFrame, body: str = "body", key: str = "doc_id") -> DataFrame:
    """Keys of documents whose body cannot be read."""
    return parse_documents(docs, body).where(~F.col("readable")).select(key)


def report_unreadable(docs: DataFrame, path: str, body: str = "body", key: str = "doc_id") -> int:
    """Write the keys of unreadable documents to ``path``, log where they are and return their number."""
    unreadable_documents(docs, body, key).write.mode("overwrite").parquet(path)
    count = docs.sparkSession.read.parquet(path).count()
    log.log(logging.WARNING if count else logging.INFO, "%d unreadable metrics documents, listed in %s", count, path)
    return count


def document_cells(docs: DataFrame, body: str = "body", keys: tuple[str, ...] = ("doc_id", "run_id")) -> DataFrame:
    """One row per confusion cell of each readable document.

    The document's accuracy rides along, null when missing or NaN. Documents
    with an empty or missing cell list, and unreadable ones, give no rows.
    """
    parsed = parse_documents(docs, body).where(F.col("readable"))
    return parsed.select(
        *keys,
        finite_or_null("doc.accuracy").alias("accuracy"),
        F.explode("doc.confusion_matrix").alias("cell"),
    ).select(*keys, "accuracy", "cell.Severity", "cell.prediction", "cell.count")


def document_accuracy(docs: DataFrame, body: str = "body", key: str = "doc_id") -> DataFrame:
    """The accuracy of each readable document, null when missing or NaN."""
    parsed = parse_documents(docs, body).where(F.col("readable"))
    return parsed.select(key, finite_or_null("doc.accuracy").alias("accuracy"))


def write_metrics(document: DataFrame, path: str) -> None:
    """Replace the stored document(s) with JSON Lines holding accuracy and confusion_matrix."""
    document.select("accuracy", "confusion_matrix").coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read stored documents back with their declared schema; a missing path is an error."""
    return spark.read.schema(METRICS_SCHEMA).option("multiLine", multiline).json(path)


def cells_of(document: DataFrame) -> DataFrame:
    """The confusion cells of stored documents as rows."""
    return document.select(F.inline("confusion_matrix")).select(*CELL_SCHEMA.fieldNames())
