"""Hand-computed cases for inputs that change, break or hold odd values. All rows are made up for these tests."""

import json
import os

from pyspark.sql import functions as F

from fleetlens.functions.timeparse import parse_export_timestamp, parse_iso_timestamp
from fleetlens.plans.enrichment_jobs import load_catalog, parse_loss, typed_routes
from fleetlens.plans.request_jobs import interval_columns
from fleetlens.plans.routing_jobs import route_payloads


def test_a_rewritten_export_behind_a_uri_is_read_again(spark, sf_small, tmp_path):
    routes = spark.read.parquet(f"{sf_small}/routes.parquet").where("route_id is not null").dropDuplicates(["route_id"])
    uri = f"file://{tmp_path}"
    routes.limit(1).write.parquet(f"{uri}/routes.parquet")
    assert typed_routes(spark, uri).count() == 1
    routes.limit(3).write.mode("overwrite").parquet(f"{uri}/routes.parquet")
    assert typed_routes(spark, uri).count() == 3


def test_an_unreadable_optional_table_counts_as_absent(spark, sf_small, tmp_path):
    for name in os.listdir(sf_small):
        os.symlink(f"{sf_small}/{name}", tmp_path / name)
    (tmp_path / "routes.parquet").unlink()
    (tmp_path / "routes.parquet").write_text("no parquet")
    present = {r.table_name: r.present for r in load_catalog(spark, str(tmp_path)).collect()}
    assert not present["routes"] and present["route_stops"]
    loss = [r for r in parse_loss(spark, str(tmp_path)).collect() if r.table_name == "routes"]
    assert {r.column_name for r in loss} == {"departure_planned", "departure_actual"}
    assert all(r.nonempty == 0 and r.share_failed is None for r in loss)


def test_only_real_clock_times_parse(spark):
    df = spark.createDataFrame([("2025-04-01 10:15:59",), ("2025-04-01 10:15:60",), ("2025-04-01 10:15:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_export_timestamp(F.col("t"))).collect()] == [False, True, True]
    assert [r[0] is None for r in df.select(parse_iso_timestamp(F.col("t"))).collect()] == [False, True, True]


def test_a_missing_prediction_has_no_interval(spark):
    df = spark.createDataFrame([(None,), (0.5,)], "d double").select(*[c.alias(n) for n, c in interval_columns(F.col("d")).items()])
    missing, small = df.collect()
    assert missing.lower_90 is None and small.lower_90 == 0.0


def test_every_stop_of_a_route_body_has_all_fields(spark, sf_small):
    for row in route_payloads(spark, sf_small).select("body").collect():
        assert all(len(stop) == 14 for stop in json.loads(row.body)["stops"])
