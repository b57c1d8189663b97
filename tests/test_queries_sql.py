"""Each exact query equals its SQL statement in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from comparing import difference, duck
from roadlake.plans import cleaning_queries as C
from roadlake.plans import evaluation_queries as E
from roadlake.plans import lake_queries as L
from roadlake.plans import mart_queries as M
from roadlake.plans import severity_queries as S

CASES = [
    (M.top_cities, M.TOP_CITIES_SQL),
    (M.city_counts, M.CITY_COUNTS_SQL),
    (M.geo_metrics, M.GEO_METRICS_SQL),
    (M.time_metrics, M.TIME_METRICS_SQL),
    (M.top_places, M.TOP_PLACES_SQL),
    (M.state_counts, M.STATE_COUNTS_SQL),
    (M.monthly_counts, M.MONTHLY_COUNTS_SQL),
    (M.city_severity_counts, M.CITY_SEVERITY_COUNTS_SQL),
    (M.namesake_cities, M.NAMESAKE_CITIES_SQL),
    (M.state_severity_counts, M.STATE_SEVERITY_COUNTS_SQL),
    (M.weekday_hour_counts, M.WEEKDAY_HOUR_COUNTS_SQL),
    (M.accident_hotspots, M.ACCIDENT_HOTSPOTS_SQL),
    (M.city_trends, M.CITY_TRENDS_SQL),
    (M.severity_by_weather, M.SEVERITY_BY_WEATHER_SQL),
    (M.clearance_times, M.CLEARANCE_TIMES_SQL),
    (M.dangerous_roads, M.DANGEROUS_ROADS_SQL),
    (L.late_reports, L.LATE_REPORTS_SQL),
    (L.quarantine_reports, L.QUARANTINE_REPORTS_SQL),
    (E.model_drift, E.MODEL_DRIFT_SQL),
    (E.class_scores, E.CLASS_SCORES_SQL),
    (C.parse_timestamp, C.PARSE_TIMESTAMP_SQL),
    (C.parse_coordinates, C.PARSE_COORDINATES_SQL),
    (C.parse_severity, C.PARSE_SEVERITY_SQL),
    (C.normalize_text, C.NORMALIZE_TEXT_SQL),
    (C.date_parts_of_start, C.DATE_PARTS_SQL),
    (C.cleaning_audit, C.CLEANING_AUDIT_SQL),
    (C.split_batches, C.SPLIT_BATCHES_SQL),
    (C.sanitize_columns, C.SANITIZE_COLUMNS_SQL),
    (C.duplicate_reports, C.DUPLICATE_REPORTS_SQL),
    (E.confusion_counts, E.CONFUSION_COUNTS_SQL),
    (E.confusion_pivot, E.CONFUSION_PIVOT_SQL),
    (E.metrics_document, E.METRICS_DOCUMENT_SQL),
    (E.accuracy, E.ACCURACY_SQL),
    (E.accuracy_by_run, E.ACCURACY_BY_RUN_SQL),
    (E.confusion_by_run, E.CONFUSION_BY_RUN_SQL),
    (E.metrics_by_run, E.METRICS_BY_RUN_SQL),
    (E.majority_baseline, E.MAJORITY_BASELINE_SQL),
    (E.read_metrics, E.READ_METRICS_SQL),
    (E.metrics_dashboard, E.METRICS_DASHBOARD_SQL),
    (E.format_accuracy, E.FORMAT_ACCURACY_SQL),
    (S.restrict_to_top_cities, S.RESTRICT_TO_TOP_CITIES_SQL),
    (S.drop_incomplete, S.DROP_INCOMPLETE_SQL),
    (S.training_frame, S.TRAINING_FRAME_SQL),
    (S.severity_counts, S.SEVERITY_COUNTS_SQL),
    (S.split_train_test, S.SPLIT_TRAIN_TEST_SQL),
    (S.index_categories, S.INDEX_CATEGORIES_SQL),
    (S.assemble_features, S.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_query_equals_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert difference(query(spark, tables), duck(tables), sql) == ""


# Spark column types and the DuckDB types their SQL statements should give.
DUCK_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "timestamp": "TIMESTAMP",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_schema_equals_sql(spark, small, query, sql):
    relation = duck(small).sql(sql)
    expected = list(zip(relation.columns, map(str, relation.types)))
    fields = query(spark, small).schema.fields
    assert [f.name for f in fields] == [name for name, _ in expected]
    for field, (_, duck_type) in zip(fields, expected):
        spark_type = field.dataType.simpleString()
        if spark_type.startswith("array<struct"):
            assert duck_type.startswith("STRUCT") and duck_type.endswith("[]")
        else:
            assert DUCK_TYPES[spark_type] == duck_type, field.name
