"""The physical plans the queries should get: pruned scans, partial aggregation,
top-k without a global sort, and a broadcast of the bounded key list."""

from __future__ import annotations

from roadlake.operators import marts
from roadlake.plans import mart_queries, severity_queries
from roadlake.plans.tables import silver_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_ranking_reads_one_column_and_takes_top_k(spark, small):
    plan = _plan(marts.top_cities(silver_rows(spark, small)))
    assert "ReadSchema: struct<City:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "RoundRobinPartitioning" not in plan
    assert plan.count("HashAggregate") >= 2


def test_place_counts_prune_columns(spark, small):
    plan = _plan(mart_queries.geo_metrics(spark, small))
    assert "ReadSchema: struct<City:string,State:string>" in plan


def test_top_city_rows_use_broadcast_semi_join(spark, small):
    plan = _plan(severity_queries.restrict_to_top_cities(spark, small))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
