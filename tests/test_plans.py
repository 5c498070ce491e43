"""Plan shape: range joins become equi-joins, filters reach the scans, no Python outside the search."""

import pytest

from helpers import job

JOINS = ["join_nearest_weather", "join_nearest_traffic", "enrich_stops", "distance_matrix", "route_cost",
         "validate_routes", "build_feature_table"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOINS)
def test_no_nested_loop_or_cartesian_join(spark, sf_small, name):
    plan = physical(job(name)(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["enrich_stops", "route_cost", "score_requests_heuristic", "validate_routes"])
def test_no_python_evaluation(spark, sf_small, name):
    plan = physical(job(name)(spark, sf_small))
    for node in ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_typed_scans_prune_columns(spark, sf_small):
    plan = physical(job("route_summary")(spark, sf_small))
    assert "ReadSchema: struct<route_id:string,latitude:double,longitude:double" in plan
    assert "planned_arrival" not in plan
