"""Hand-computed values of the scalar formulas."""

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km, planar_km
from fleetlens.operators import features as FT
from fleetlens.plans.request_jobs import interval_columns


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_distances(spark):
    lit = F.lit
    assert one(spark, haversine_km(lit(39.0), lit(37.0), lit(40.0), lit(37.0))) == pytest.approx(111.1949, abs=1e-4)
    assert one(spark, haversine_km(lit(39.0), lit(37.0), lit(39.0), lit(38.0))) == pytest.approx(86.4143, abs=1e-4)
    assert one(spark, planar_km(lit(39.0), lit(37.0), lit(39.0), lit(38.0))) == pytest.approx(111.1949, abs=1e-4)


def test_bins(spark):
    got = [one(spark, FT.precip_intensity(F.lit(v))) for v in [0.0, 2.0, 10.0, 50.0, 60.0, -5.0]]
    assert got == ["none", "light", "moderate", "heavy", "extreme", None]
    got = [one(spark, FT.congestion_category(F.lit(v))) for v in [0.1, 0.3, 0.6, 1.0, 1.5]]
    assert got == ["free_flow", "low", "moderate", "heavy", None]
    assert one(spark, FT.congestion_category(F.lit(None).cast("double"))) is None
    hours = [one(spark, FT.time_of_day_category(F.lit(h))) for h in [5, 6, 9, 16, 19, 22]]
    assert hours == ["night", "morning_rush", "midday", "afternoon_rush", "evening", "late_night"]


def test_interval(spark):
    iv = interval_columns(F.lit(10.0))
    assert [one(spark, iv[k]) for k in ["std_dev", "lower_90", "upper_90"]] == [3.3, 4.57, 15.43]
    iv = interval_columns(F.lit(0.0))
    assert [one(spark, iv[k]) for k in ["std_dev", "lower_90", "upper_90"]] == [1.5, 0.0, 2.47]
