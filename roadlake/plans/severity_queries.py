"""Queries around the severity model, on the silver rows of a folder of tables.

The model input comes from silver and the gold top cities. Jobs that need a
saved model train one first into a fresh lake under the shared checkpoint
folder, so every query sees a model fitted on exactly its own input; the same
rows grow the same forest, so separate queries agree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.lake import Lake, new_lake
from roadlake.operators import marts
from roadlake.operators import severity_model as sm
from roadlake.plans import jobs
from roadlake.plans.tables import silver_rows, with_silver


# Cities kept in the gold ranking, a proven bound on the broadcast key list.
TOP_SIZE = jobs.GOLD_SIZE


def _gold_lake(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[Lake, DataFrame]:
    """A lake holding the gold cities of the raw table, and the silver rows they rank."""
    lake = new_lake(spark, purpose)
    rows = silver_rows(spark, tables_dir)
    jobs.write_gold(spark, rows, lake)
    return lake, rows


def _top(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = silver_rows(spark, tables_dir)
    return rows, marts.top_cities(rows, TOP_SIZE)


def restrict_to_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose city is one of the top cities."""
    rows, top = _top(spark, tables_dir)
    return marts.restrict_to_keys(rows, top, on="City", few=True)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with every model input present and not NaN."""
    rows = silver_rows(spark, tables_dir).select("ID", *sm.MODEL_INPUT_COLUMNS)
    return sm.drop_incomplete(rows)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete top-city silver rows: ID, feature inputs and label."""
    rows, top = _top(spark, tables_dir)
    return sm.training_frame(rows, top)


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per severity class in the training frame."""
    return marts.severity_counts(training_frame(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct training-frame ID and its side, 'train' or 'test'."""
    ids = training_frame(spark, tables_dir).select("ID").distinct()
    return sm.with_side(ids)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and State indexes by falling frequency over the training frame."""
    return sm.category_indexes(training_frame(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's 7 features in the model's order."""
    return sm.features_of(training_frame(spark, tables_dir))


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 50-tree forest on the training side; its feature importances."""
    frame = training_frame(spark, tables_dir)
    model = sm.fit_pipeline(sm.side(frame, "train"))
    return spark.createDataFrame(sm.feature_importances(model), "feature string, importance double")


def train_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and score: ID, Severity and prediction of every holdout row."""
    lake, rows = _gold_lake(spark, tables_dir, "train-severity")
    return jobs.train_severity(spark, lake, rows).holdout


def tune_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each forest size, and the holdout accuracy of the one chosen."""
    lake, rows = _gold_lake(spark, tables_dir, "tune-severity")
    return jobs.tune_severity(spark, lake, rows)


def backtest_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's accuracy in each year after learning from earlier years only."""
    lake, rows = _gold_lake(spark, tables_dir, "backtest-severity")
    return jobs.backtest_severity(spark, lake, rows)


def severity_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the saved severity model relies on each of its features."""
    lake, rows = _gold_lake(spark, tables_dir, "severity-drivers")
    jobs.train_severity(spark, lake, rows)
    return jobs.severity_drivers(spark, lake)


def evaluate_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's holdout confusion cells, sorted, with accuracy."""
    lake, rows = _gold_lake(spark, tables_dir, "evaluate-severity")
    jobs.train_severity(spark, lake, rows)
    return jobs.evaluate_severity(spark, lake, rows)


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored holdout metrics document, read back."""
    lake, rows = _gold_lake(spark, tables_dir, "metrics-report")
    jobs.train_severity(spark, lake, rows)
    return jobs.metrics_report(spark, lake, rows)


def score_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and class probabilities of complete top-city rows, by the saved model."""
    lake, rows = _gold_lake(spark, tables_dir, "score-reports")
    jobs.train_severity(spark, lake, rows)
    model = sm.load_model(lake.model)
    return jobs.score_reports(spark, rows, spark.read.parquet(lake.gold), model)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of the model saved and loaded back in a new session."""
    lake, _ = _gold_lake(spark, tables_dir, "model-roundtrip")
    jobs.train_severity(spark, lake, silver_rows(spark, tables_dir))
    fresh = spark.newSession()
    return jobs.holdout_predictions(fresh, lake, sm.load_model(lake.model, fresh), silver_rows(fresh, tables_dir))


# DuckDB SQL stating the model-input queries over the raw table, for tests.
_TOP_SQL = "SELECT City FROM silver GROUP BY City ORDER BY count(*) DESC, City ASC NULLS LAST LIMIT 20"
_COMPLETE_SQL = " AND ".join(
    f"{c} IS NOT NULL" for c in ("Start_Lat", "Start_Lng", "City", "State", "year", "month", "day", "Severity")
) + " AND NOT isnan(Start_Lat) AND NOT isnan(Start_Lng)"
_FRAME_SQL = (
    "SELECT ID, Start_Lat, Start_Lng, City, State, year, month, day, Severity FROM silver "
    f"WHERE City IN (SELECT City FROM ({_TOP_SQL}) t WHERE City IS NOT NULL) AND {_COMPLETE_SQL}"
)
RESTRICT_TO_TOP_CITIES_SQL = with_silver(
    f"SELECT * FROM silver WHERE City IN (SELECT City FROM ({_TOP_SQL}) t WHERE City IS NOT NULL)"
)
DROP_INCOMPLETE_SQL = with_silver(
    f"SELECT ID, Start_Lat, Start_Lng, City, State, year, month, day, Severity FROM silver WHERE {_COMPLETE_SQL}"
)
TRAINING_FRAME_SQL = with_silver(_FRAME_SQL)
SEVERITY_COUNTS_SQL = with_silver(f"SELECT Severity, count(*) AS count FROM ({_FRAME_SQL}) f GROUP BY Severity")
SPLIT_TRAIN_TEST_SQL = with_silver(
    "SELECT ID, CASE WHEN CAST(('0x' || substr(md5('holdout:42:' || ID), 1, 8)) AS BIGINT) % 10000 < 8000 "
    f"THEN 'train' ELSE 'test' END AS side FROM (SELECT DISTINCT ID FROM ({_FRAME_SQL}) f) d"
)
_INDEXES_SQL = f"""
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS DOUBLE) AS index
FROM (SELECT 'City' AS "column", City AS value, count(*) AS n FROM ({_FRAME_SQL}) f GROUP BY City
      UNION ALL
      SELECT 'State', State, count(*) FROM ({_FRAME_SQL}) f GROUP BY State) c
"""
INDEX_CATEGORIES_SQL = with_silver(
    f"SELECT * FROM ({_INDEXES_SQL}) i UNION ALL "
    f'SELECT "column", NULL, CAST(count(*) AS DOUBLE) FROM ({_INDEXES_SQL}) i GROUP BY "column"'
)
ASSEMBLE_FEATURES_SQL = with_silver(f"""
SELECT f.ID, [f.Start_Lat, f.Start_Lng, ci.index, si.index, f.year, f.month, f.day]::DOUBLE[] AS features
FROM ({_FRAME_SQL}) f
JOIN ({_INDEXES_SQL}) ci ON ci."column" = 'City' AND ci.value = f.City
JOIN ({_INDEXES_SQL}) si ON si."column" = 'State' AND si.value = f.State
""")
