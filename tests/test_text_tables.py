"""Tolerant typing of dirty text exports, catalog reporting and parse-loss counts."""

import datetime as dt
import os

import pytest

from fleetlens.sources import catalog
from fleetlens.sources.text_tables import ROUTE_STOPS, load_typed, type_table

HEADER = [c for c, _ in ROUTE_STOPS.columns]


def write_csv(folder, name, rows, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else (f'"{v}"' if "," in str(v) else str(v)) for v in r) + "\n")
    return path


def stop_row(**over):
    base = dict(route_id="RT-1", stop_sequence="1", stop_id="ST-1", latitude="47.1", longitude="10.2",
                distance_from_prev_km="3.5", road_type="urban", planned_arrival="2025-03-04 10:15:00",
                actual_arrival="", time_window_open="", time_window_close="2025-03-04 11:00:00",
                planned_service_min="10", actual_service_min="", planned_travel_min="12.5",
                actual_travel_min="", delay_at_stop_min="1.5", missed_time_window="0", delay_probability="0.2",
                package_count="4", package_weight_kg="10")
    base.update(over)
    return [base[c] for c in HEADER]


def test_dirty_cells_null_only_themselves(spark, scratch):
    folder = os.path.join(scratch, "dirty")
    rows = [
        stop_row(),
        stop_row(stop_id="ST-2", latitude="NaN", longitude="12,5", planned_arrival="2025-02-30 08:15:00",
                 road_type=" Van\t", missed_time_window="1.0", package_count="0.5", stop_sequence="2.0"),
        stop_row(stop_id="ST-3", delay_probability="n/a", planned_arrival="03/04/2025 10:15",
                 time_window_close="2025-04-02T11:00:00", missed_time_window="yes", package_count="-2",
                 latitude="91.2034"),
        stop_row(stop_id="ST-3", delay_probability="n/a", planned_arrival="03/04/2025 10:15",
                 time_window_close="2025-04-02T11:00:00", missed_time_window="yes", package_count="-2",
                 latitude="91.2034"),
    ]
    write_csv(folder, "route_stops", rows)
    typed = {r["stop_id"]: r for r in load_typed(spark, folder, "route_stops").collect()}
    assert load_typed(spark, folder, "route_stops").count() == 4
    a, b, c = typed["ST-1"], typed["ST-2"], typed["ST-3"]
    assert a["planned_arrival"] == dt.datetime(2025, 3, 4, 10, 15)
    assert (a["latitude"], a["package_count"], a["missed_time_window"]) == (47.1, 4, 0)
    assert (b["latitude"], b["longitude"], b["planned_arrival"]) == (None, None, None)
    assert (b["road_type"], b["missed_time_window"], b["package_count"], b["stop_sequence"]) == ("van", 1, None, 2)
    assert b["delay_at_stop_min"] == 1.5
    assert (c["delay_probability"], c["planned_arrival"], c["time_window_close"]) == (None, None, None)
    assert (c["missed_time_window"], c["package_count"], c["latitude"]) == (None, -2, 91.2034)


def test_absent_and_extra_columns(spark):
    raw = spark.createDataFrame([("RT-1", "7", "x")], "route_id string, stop_sequence string, note string")
    typed = type_table(raw, ROUTE_STOPS)
    assert typed.columns == ["route_id", "stop_sequence", "note"]
    assert typed.first()["stop_sequence"] == 7


def test_white_space_goes_without_regular_expressions(spark):
    raw = spark.createDataFrame([(x,) for x in ("\x0b\fVan \r\n", "\t Cargo  Bike", " \t ", "", None)], "road_type string")
    typed = type_table(raw, ROUTE_STOPS)
    assert [r["road_type"] for r in typed.collect()] == ["van", "cargo  bike", "", "", None]
    assert "regexp_replace" not in typed._jdf.queryExecution().optimizedPlan().toString()


def test_export_times_are_strict(spark):
    texts = {"2025-03-30 02:30:00": dt.datetime(2025, 3, 30, 2, 30), "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59)}
    texts |= dict.fromkeys(["2025-02-29 10:00:00", "2025-13-01 10:00:00", "2025-03-04 24:00:00", "2025-03-04 10:60:00", "2025-03-04 10:15:60",
                            " 2025-03-04 10:15:00", "2025-03-04 10:15:00\n", "2025-03-04T10:15:00", "2025-03-04 10:15:00Z", "2025-03-04 10:15", ""])
    raw = spark.createDataFrame([(x, x) for x in texts], "stop_id string, planned_arrival string")
    assert {r["stop_id"]: r["planned_arrival"] for r in type_table(raw, ROUTE_STOPS).collect()} == texts


def test_catalog_tolerates_absent_optional_tables(spark, scratch):
    folder = os.path.join(scratch, "partial")
    write_csv(folder, "route_stops", [stop_row(), stop_row()])
    got = {r["table_name"]: r for r in catalog.load_catalog(spark, folder).collect()}
    assert (got["route_stops"]["present"], got["route_stops"]["rows"], got["route_stops"]["columns"]) == (True, 2, 20)
    assert (got["routes"]["present"], got["routes"]["rows"], got["routes"]["columns"]) == (False, 0, 0)
    assert spark.table("route_stops").count() == 2


def test_catalog_requires_stops(spark, scratch):
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder, exist_ok=True)
    with pytest.raises(Exception):
        catalog.load_catalog(spark, folder).collect()


def test_parse_loss_counts_text_that_failed(spark, scratch):
    folder = os.path.join(scratch, "loss")
    write_csv(folder, "route_stops", [
        stop_row(planned_arrival="NaT", actual_arrival="  "),
        stop_row(planned_arrival="2025-02-30 08:15:00"),
        stop_row(),
    ])
    got = {(r["table_name"], r["column_name"]): r for r in catalog.parse_loss(spark, folder).collect()}
    pa = got[("route_stops", "planned_arrival")]
    assert (pa["nonempty"], pa["failed"]) == (3, 2)
    aa = got[("route_stops", "actual_arrival")]
    assert (aa["nonempty"], aa["failed"], aa["share_failed"]) == (0, 0, None)
