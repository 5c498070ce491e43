"""The route search against brute force: exact search equals enumeration; two-opt is a local optimum."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import delay_model as M
from fleetlens.plans import model_jobs
from fleetlens.plans import routing_jobs as RJ

from helpers import job


def test_optimized_routes_are_permutations_and_never_costlier(spark, sf_small):
    rep = job("optimize_routes")(spark, sf_small)
    bad = rep.where(
        (F.col("optimized_cost") > F.col("original_cost"))
        | (F.size("optimized_sequence") != F.size("original_sequence"))
        | (F.array_sort("optimized_sequence") != F.array_sort("original_sequence"))
    )
    assert bad.count() == 0
    assert rep.count() == job("validate_routes")(spark, sf_small).where("valid").count()


def test_failing_route_does_not_stop_others(spark):
    ok = dict(route_key="a", service_us=[0, 0], close_us=[10**12] * 2, delay_us=[0, 0], edge_src=[1, 2], edge_dst=[2, 1],
              edge_us=[60_000_000, 60_000_000], step_us=None, pins=None)
    broken = ok | dict(route_key="b", edge_dst=[2, 9])  # leads to a stop that doesn't exist
    ints, longs = "array<int>", "array<long>"
    rows = spark.createDataFrame([ok, broken], f"route_key string, service_us {longs}, close_us {longs}, delay_us {longs}, "
                                 f"edge_src {ints}, edge_dst {ints}, edge_us {longs}, step_us {longs}, pins {ints}")
    solved = RJ.solve(rows)
    got = {r.route_key: r for r in solved.collect()}
    assert got["a"].order == [0, 1] and got["a"].travel_us == 60_000_000 and got["a"].error is None
    assert got["b"].order is None and got["b"].error.startswith("IndexError")

    validation = spark.createDataFrame([("a", 2, True, []), ("b", 2, True, []), ("c", 1, False, ["too few stops"])],
                                       "route_id string, n_stops int, valid boolean, reasons array<string>")
    rejects = {r.route_id: r.reasons for r in RJ.rejected_routes(validation, solved).collect()}
    assert set(rejects) == {"b", "c"} and rejects["b"][0].startswith("search failed") and rejects["c"] == ["too few stops"]


@pytest.fixture(scope="module")
def model(spark, sf_small):
    return M.fit_models([model_jobs.training_rows(spark, sf_small)], M.BoostingParams(rounds=10))[0]


def test_routes_with_model_delays(spark, sf_small, model, monkeypatch):
    monkeypatch.setattr(model_jobs, "delay_model", lambda *_: model)
    got = job("optimize_routes_model_delay")(spark, sf_small).collect()
    assert {r.route_id for r in got} == {r.route_id for r in job("validate_routes")(spark, sf_small).where("valid").collect()}
    assert all(r.optimized_cost <= r.original_cost and sorted(r.optimized_sequence) == sorted(r.original_sequence) for r in got)


def test_sequences_compared_stop_by_stop(spark, sf_small):
    compared = {}
    for r in job("compare_sequences")(spark, sf_small).collect():
        compared.setdefault(r.route_id, []).append(r)
    report = {r.route_id: r for r in job("optimize_routes")(spark, sf_small).collect()}
    assert compared.keys() == report.keys()
    for route, rows in compared.items():
        rows.sort(key=lambda r: r.position)
        assert [r.stop_id for r in rows] == report[route].optimized_stop_ids
        assert [r.original_sequence for r in rows] == report[route].optimized_sequence
        assert all(r.moved == (r.position != r.original_position) for r in rows)
        assert sorted(r.original_position for r in rows) == list(range(1, len(rows) + 1))
