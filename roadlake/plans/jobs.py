"""End-to-end jobs over a lake: land, clean, publish, rank, train, evaluate, report.

Each job reads what the previous one wrote under the same ``Lake`` root, so a
run never mixes a stale or differently split copy into a later stage. Every
write replaces its target; rerunning a job gives the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlake.functions.buckets import load_batch
from roadlake.functions.formatting import accuracy_percent
from roadlake.functions.naming import sanitized_names
from roadlake.lake import LOAD_DATES, Lake, as_date, load_date_of, stored
from roadlake.operators import evaluation, marts, model_selection, quality
from roadlake.operators import severity_model as sm
from roadlake.operators.cleaning import clean_reports
from roadlake.sources import bronze, catalog, metrics_docs, silver
from roadlake.sources.files import header_names, read_csv, write_mart
from roadlake.schemas import DATE_PARTS, MODEL_INPUT_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

log = logging.getLogger("roadlake")

GOLD_SIZE = 20
DATABASE = "accidents_db"
TABLE = "silver_accidents"
VIEW = "silver_accidents_view"
BATCHES = range(1, len(LOAD_DATES) + 1)


@dataclass(frozen=True)
class LoadReport:
    """What one landing wrote: its load date, the source rows seen and the batch rows."""

    load_date: date
    source_rows: int
    rows: int


def read_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """The raw export as a headered CSV whose header names the columns.

    Columns that the library knows have their declared types. All others are
    text, whatever they hold, so no value is changed. Every file must have the
    same header. ``multiline`` reads values that hold line breaks, at one task
    for each file.
    """
    names = header_names(spark, path, multiline)
    sanitized_names(names)
    known = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    schema = StructType([StructField(name, known.get(name, StringType())) for name in names])
    return read_csv(spark, path, schema, multiline)


def sanitize_columns(raw: DataFrame) -> DataFrame:
    """Rename columns whose names a columnar file cannot take; data is untouched."""
    return raw.toDF(*sanitized_names(raw.columns))


def source_row_count(raw: DataFrame) -> DataFrame:
    """One row: the number of records in the raw export, repeats counted each time."""
    return marts.row_count(raw)


def land_export(spark: SparkSession, raw: DataFrame, lake: Lake, load_date: date | str,
                files: int | None = bronze.FILES_PER_LOAD) -> LoadReport:
    """Land a whole export under one load date, replacing only that date's folder.

    Column names are sanitized and ``files`` Parquet files are written
    (``None``: files sized by adaptive execution). The folder is marked
    unfinished before and finished after the write. Rows written are counted in
    the writing tasks and are exact; the source rows are counted before the
    shuffle, a log figure that a recomputed task can inflate (the exact figure
    is ``source_row_count``).
    """
    return _land(spark, sanitize_columns(raw), lake, load_date, files, None)


def _land(spark: SparkSession, renamed: DataFrame, lake: Lake, load_date: date | str,
          files: int | None, batch: int | None) -> LoadReport:
    load_date = as_date(load_date)
    tag = load_date.isoformat()
    source_seen, written = Observation(f"source-{tag}"), Observation(f"landed-{tag}")
    rows = renamed.observe(source_seen, F.count(F.lit(1)).alias("rows"))
    if batch is not None:
        rows = rows.where(load_batch("ID") == F.lit(batch))
    bronze.write_manifest(spark, lake, load_date, "started", None)
    bronze.write_dated_batch(rows, lake.dated(load_date), files, observation=written)
    report = LoadReport(load_date, int(source_seen.get["rows"]), int(written.get["rows"]))
    bronze.write_manifest(spark, lake, load_date, "finished", report.rows)
    log.info("landed %s: %d of %d source rows", load_date, report.rows, report.source_rows)
    return report


def ingest_batch(spark: SparkSession, raw: DataFrame, lake: Lake, batch: int,
                 files: int | None = bronze.FILES_PER_LOAD) -> LoadReport:
    """Land one of the three batches of the raw export under its load date.

    The batch is picked by an MD5 hash of the report ID (shares 33/33/34%), in
    the same single pass that lands it; see ``land_export``.
    """
    return _land(spark, sanitize_columns(raw), lake, load_date_of(batch), files, batch)


def ingest_batches(spark: SparkSession, raw: DataFrame, lake: Lake, batches: Iterable[int] = BATCHES,
                   files: int | None = None) -> list[LoadReport]:
    """Land several batches of the raw export with a single scan of it.

    Each folder gets as many files as its rows need, so that no task reads more
    when the export grows, unless ``files`` fixes their number.
    The rows are kept on the executors' disks while one batch after the other is
    written; a lost executor reads its part of the export again.
    """
    batches = list(batches)
    rows = sanitize_columns(raw)
    if len(batches) > 1:
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        return [_land(spark, rows, lake, load_date_of(batch), files, batch) for batch in batches]
    finally:
        rows.unpersist()


def resume_ingest(spark: SparkSession, raw: DataFrame, lake: Lake,
                  files: int | None = None) -> list[LoadReport]:
    """Land every batch whose folder is not finished; finished folders stay as they are."""
    done = set(bronze.finished_dates(spark, lake))
    log.info("bronze already finished: %s", sorted(map(str, done)))
    return ingest_batches(spark, raw, lake, [b for b in BATCHES if load_date_of(b) not in done], files)


def build_silver(spark: SparkSession, lake: Lake, load_dates: Iterable[date | str] | None = None) -> int:
    """Clean the listed bronze load dates (all finished ones by default) into silver.

    The whole silver tree is replaced. Returns the number of rows written.
    """
    rows = clean_reports(bronze.read_bronze(spark, lake, load_dates, with_load_date=True), keep=[silver.LOAD_DATE])
    written = silver.rebuild(spark, lake, rows)
    log.info("silver: %d rows", written)
    return written


def update_silver(spark: SparkSession, lake: Lake, load_date: date | str) -> int:
    """Fold one bronze load date into silver, replacing what it brought before.

    Only this load date is read and cleaned. Other load dates keep their rows,
    also on the same event dates. Running it again, after a stop or
    with the same bronze, gives the same silver. Returns the rows of the load date.
    """
    written = silver.deliver(spark, lake, load_date, clean_reports(bronze.read_bronze(spark, lake, [load_date])))
    log.info("silver: %d rows of load date %s", written, load_date)
    return written


def quarantine_reports(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Write usable reports to the lake's checked silver table and all others to its quarantine.

    The quarantine, which is returned read back, holds the ID, the six required columns as they
    were sent and the names of those at fault. Both tables are replaced. Rows that are
    missing from them, or too many there, are an error.
    """
    judged = quality.judged_reports(raw)
    usable = F.size("reasons") == 0
    passed = silver.write_partitioned(judged.where(usable).select(*SILVER_COLUMNS), lake.checked)
    as_sent = [F.col(f"raw_{c}").alias(c) for c in quality.REQUIRED]
    write_mart(judged.where(~usable).select("ID", *as_sent, "reasons"), lake.quarantine)
    held_back = spark.read.parquet(lake.quarantine)
    held, rows = held_back.count(), raw.count()
    if passed + held != rows:
        raise RuntimeError(f"{rows} reports came, but {passed} passed and {held} were held back")
    log.info("reports: %d passed, %d held back", passed, held)
    return held_back


def publish_silver(spark: SparkSession, lake: Lake, db: str = DATABASE, table: str = TABLE,
                   drop_first: bool = False, location: str | None = None,
                   external: bool = False) -> DataFrame:
    """Publish silver as a catalog table and return it read back by name.

    The database is created when absent. By default the table is a managed,
    unpartitioned copy of silver that is replaced, and dropped first only when
    ``drop_first``. With ``external`` the silver tree itself is registered as
    a partitioned table, so nothing is copied however large silver is, and
    filters on year, month and day prune folders. Read and write errors
    propagate.
    """
    catalog.prepare_database(spark, db, location=location, drop_table=table if drop_first else None)
    catalog.register_view(silver.read_silver(spark, lake), VIEW)
    if external:
        if silver.delivered_dates(spark, lake):
            raise ValueError("silver holds deliveries beside its tree; rebuild it to publish it in place")
        qualified = catalog.register_external(spark, db, table, lake.silver, SILVER_SCHEMA, DATE_PARTS)
    else:
        qualified = catalog.save_table(spark.table(VIEW), db, table)
    return spark.sql(f"SELECT * FROM {qualified}")


def write_gold(spark: SparkSession, silver_df: DataFrame, lake: Lake, k: int = GOLD_SIZE) -> DataFrame:
    """Write the top-k cities of ``silver_df`` as the gold table and read it back."""
    write_mart(marts.top_cities(silver_df, k), lake.gold)
    return spark.read.parquet(lake.gold)


def top_cities(spark: SparkSession, lake: Lake, k: int = GOLD_SIZE) -> DataFrame:
    """The gold job: rank silver cities and replace the gold table."""
    return write_gold(spark, silver.read_silver(spark, lake), lake, k)


# Data-mart tables computed from silver, by name.
MARTS = {
    "city_counts": marts.city_counts,
    "geo_metrics": marts.geo_metrics,
    "time_metrics": marts.time_metrics,
    "top_places": marts.top_places,
    "state_counts": marts.state_counts,
    "monthly_counts": marts.monthly_counts,
    "city_severity_counts": marts.city_severity_counts,
    "state_severity_counts": marts.state_severity_counts,
    "weekday_hour_counts": marts.weekday_hour_counts,
    "namesake_cities": marts.namesake_cities,
}


def write_marts(spark: SparkSession, lake: Lake, names: Iterable[str] = tuple(MARTS)) -> list[str]:
    """Compute the named data-mart tables from the lake's silver and replace each.

    Each table lands at ``<root>/marts/<name>``; each reads only the silver
    columns it counts. Returns the paths written.
    """
    rows = silver.read_silver(spark, lake)
    written = []
    for name in names:
        path = f"{lake.root}/marts/{name}"
        write_mart(MARTS[name](rows), path)
        written.append(path)
    return written


def lake_training_frame(spark: SparkSession, lake: Lake, silver_df: DataFrame | None = None) -> DataFrame:
    """The model input: silver (the lake's unless given) restricted to the lake's gold cities."""
    rows = silver_df if silver_df is not None else silver.read_silver(spark, lake)
    return sm.training_frame(rows, spark.read.parquet(lake.gold))


@dataclass
class TrainingResult:
    """The fitted pipeline, its holdout predictions and holdout accuracy."""

    model: PipelineModel
    holdout: DataFrame
    accuracy: float | None


def train_severity(spark: SparkSession, lake: Lake, silver_df: DataFrame | None = None) -> TrainingResult:
    """Fit the forest on the training side, save it, and score the holdout.

    ``holdout`` has ID, Severity and prediction for every test row. Silver is
    the lake's unless ``silver_df`` is given.
    """
    frame = lake_training_frame(spark, lake, silver_df)
    model = sm.fit_pipeline(sm.side(frame, "train"))
    sm.save_model(model, lake.model)
    holdout = sm.predict(model, sm.side(frame, "test")).select("ID", "Severity", "prediction")
    acc = evaluation.accuracy(holdout).first()["accuracy"]
    log.info("holdout accuracy: %s", acc)
    return TrainingResult(model, holdout, acc)


def tune_severity(spark: SparkSession, lake: Lake, silver_df: DataFrame | None = None,
                  candidates: Sequence[tuple[int, int]] = model_selection.CANDIDATES) -> DataFrame:
    """Choose the forest's trees and depth by cross-validation, then fit, score and save the chosen one.

    (num_trees, max_depth, accuracy, chosen, holdout_accuracy): one row for each
    candidate. The holdout is used once, to score the model that was chosen and
    refitted on all training rows. It is saved beside the model of ``train_severity``.
    """
    frame = stored(lake_training_frame(spark, lake, silver_df), "tuning-frame")
    train = sm.side(frame, "train")
    found = model_selection.cross_validate(train, candidates)
    trees, depth = model_selection.best_candidate(found)
    model = sm.fit_pipeline(train, trees, max_depth=depth)
    sm.save_model(model, lake.tuned_model)
    holdout = evaluation.accuracy(sm.predict(model, sm.side(frame, "test"))).first()["accuracy"]
    log.info("chosen: %d trees of depth %d, holdout accuracy %s", trees, depth, holdout)
    rows = [(*c, acc, c == (trees, depth), holdout if c == (trees, depth) else None) for c, acc in found.items()]
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, accuracy double, chosen boolean, holdout_accuracy double"
    )


def backtest_severity(spark: SparkSession, lake: Lake, silver_df: DataFrame | None = None) -> DataFrame:
    """The forest's accuracy in each year when it has learned from earlier years only; saves no model."""
    frame = stored(lake_training_frame(spark, lake, silver_df), "backtest-frame")
    return spark.createDataFrame(
        model_selection.backtest(frame), "year int, train_rows long, test_rows long, accuracy double, baseline double"
    )


def severity_drivers(spark: SparkSession, lake: Lake) -> DataFrame:
    """(feature, importance): how much the saved severity model relies on each feature."""
    found = sm.feature_importances(sm.load_model(lake.model, spark))
    rows = [(feature.removesuffix("_index"), importance) for feature, importance in found]
    return spark.createDataFrame(rows, "feature string, importance double")


def holdout_predictions(spark: SparkSession, lake: Lake, model: PipelineModel | None = None,
                        silver_df: DataFrame | None = None) -> DataFrame:
    """The saved model's predictions for the holdout side of the training frame."""
    model = model or sm.load_model(lake.model, spark)
    test = sm.side(lake_training_frame(spark, lake, silver_df), "test")
    return sm.predict(model, test).select("ID", "Severity", "prediction")


def evaluate_severity(spark: SparkSession, lake: Lake, silver_df: DataFrame | None = None) -> DataFrame:
    """Holdout confusion cells of the saved model, sorted, each with the holdout accuracy."""
    cells = evaluation.confusion_counts(holdout_predictions(spark, lake, silver_df=silver_df))
    return evaluation.cells_with_accuracy(cells)


def metrics_report(spark: SparkSession, lake: Lake, silver_df: DataFrame | None = None) -> DataFrame:
    """Store the saved model's holdout evaluation as one metrics document and read it back."""
    cells = evaluation.confusion_counts(holdout_predictions(spark, lake, silver_df=silver_df))
    metrics_docs.write_metrics(evaluation.metrics_document(cells), lake.metrics)
    return metrics_docs.read_metrics(spark, lake.metrics)


def dashboard(spark: SparkSession, lake: Lake, multiline: bool = False) -> DataFrame:
    """The stored metrics document as the dashboard shows it.

    One row per actual class: the accuracy as two-decimal percentage text and
    the counts predicted as classes 1 to 4 (0 where none). A missing document
    is an error; a document without cells gives no rows.
    """
    document = metrics_docs.read_metrics(spark, lake.metrics, multiline)
    cells = document.select(F.col("accuracy"), F.inline("confusion_matrix"))
    grid = evaluation.confusion_pivot(cells.withColumn("accuracy_pct", accuracy_percent("accuracy")),
                                      keys=["accuracy_pct"])
    return grid.select("Severity", "accuracy_pct", *[f"pred_{c}" for c in evaluation.GRID_CLASSES])


def score_reports(spark: SparkSession, silver_df: DataFrame, gold: DataFrame, model: PipelineModel) -> DataFrame:
    """Score complete top-city silver rows: ID, prediction and class probabilities."""
    rows = marts.restrict_to_keys(silver_df, gold, on="City", few=True)
    complete = sm.drop_incomplete(rows, [c for c in MODEL_INPUT_COLUMNS if c != "Severity"])
    scored = sm.predict(model, complete)
    return scored.select("ID", "prediction", vector_to_array("probability").alias("probability"))


def write_predictions(spark: SparkSession, lake: Lake, run_id: str) -> DataFrame:
    """Score complete top-city silver rows with the saved model, stored per run.

    Rows land under ``predictions/severity/run_id=<run_id>`` with the columns
    of a scored-rows table (run_id, ID, Severity, prediction, probability,
    scored_at); rescoring a run replaces that run's folder only. Returns the
    stored predictions of every run, read back.
    """
    model = sm.load_model(lake.model, spark)
    rows = marts.restrict_to_keys(silver.read_silver(spark, lake), spark.read.parquet(lake.gold), few=True)
    complete = sm.drop_incomplete(rows, [c for c in MODEL_INPUT_COLUMNS if c != "Severity"])
    scored = sm.predict(model, complete).select(
        F.lit(run_id).alias("run_id"),
        "ID",
        "Severity",
        "prediction",
        vector_to_array("probability").alias("probability"),
        F.current_timestamp().alias("scored_at"),
    )
    (
        scored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(lake.predictions)
    )
    stored = spark.read.parquet(lake.predictions)
    return stored.select("run_id", "ID", "Severity", "prediction", "probability", "scored_at")


def refresh_lake(spark: SparkSession, export_path: str, lake: Lake, db: str = DATABASE,
                 table: str = TABLE, files: int | None = None) -> DataFrame:
    """Run the whole flow from the raw export to the metrics document.

    Lands three batches, builds silver over all load dates, publishes it,
    writes gold, trains and saves the model and writes the metrics document.
    The first failing stage raises and stops the later ones. Returns gold.
    """
    raw = read_export(spark, export_path)
    ingest_batches(spark, raw, lake, files=files)
    build_silver(spark, lake, LOAD_DATES)
    publish_silver(spark, lake, db, table, location=f"{lake.warehouse}/{db}.db")
    top_cities(spark, lake)
    train_severity(spark, lake)
    metrics_report(spark, lake)
    return spark.read.parquet(lake.gold)
