"""Stop-level delay features, all native column expressions (no Python in the plan).

``build_feature_table`` composes them over the enriched stops; each ``*_features``
function also works on its own and returns only the columns it derives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.numeric import clip, round_even
from fleetlens.functions.timeparts import weekday_monday0

CALENDAR_FEATURES = [
    "hour_of_day", "day_of_week", "month", "day_of_month", "is_weekend", "time_of_day_category", "is_rush_hour",
]
WEATHER_FEATURES = ["weather_severity_index", "is_adverse_weather", "effective_visibility", "precip_intensity_cat"]
TRAFFIC_FEATURES = ["speed_ratio", "congestion_ratio_eff", "congestion_category", "congestion_delay_factor"]
PACKAGE_FEATURES = ["weight_per_package"]
NEXT_STOP_FEATURES = ["distance_to_next_stop"]
ALL_FEATURES = CALENDAR_FEATURES + WEATHER_FEATURES + TRAFFIC_FEATURES + PACKAGE_FEATURES + NEXT_STOP_FEATURES

# Rush hours used for training rows (hours 6-8 and 16-18) and for serving requests (6-9 and 16-19).
TRAINING_RUSH_HOURS = ((6, 8), (16, 18))
SERVING_RUSH_HOURS = ((6, 9), (16, 19))


def time_of_day_category(hour: Column) -> Column:
    """night [0,6), morning_rush [6,9), midday [9,16), afternoon_rush [16,19), evening [19,22), late_night [22,24)."""
    return (
        F.when(hour.isNull(), "unknown")
        .when(hour < 6, "night")
        .when(hour < 9, "morning_rush")
        .when(hour < 16, "midday")
        .when(hour < 19, "afternoon_rush")
        .when(hour < 22, "evening")
        .otherwise("late_night")
    )


def rush_hour_flag(hour: Column, ranges=TRAINING_RUSH_HOURS) -> Column:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | hour.between(lo, hi)
    return F.when(hour.isNotNull() & cond, 1).otherwise(0)


def calendar_columns(ts: Column, rush_hours=TRAINING_RUSH_HOURS) -> dict[str, Column]:
    hour = F.hour(ts)
    dow = weekday_monday0(ts)
    return {
        "hour_of_day": hour,
        "day_of_week": dow,
        "month": F.month(ts),
        "day_of_month": F.dayofmonth(ts),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "time_of_day_category": time_of_day_category(hour),
        "is_rush_hour": rush_hour_flag(hour, rush_hours),
    }


def severity_index(precip: Column, wind: Column, visibility: Column, humidity: Column) -> Column:
    """Weighted 0-1 weather severity; nulls read as 0, 0, 30, 50 and inputs are clipped to range."""
    p = F.least(F.greatest(F.coalesce(precip, F.lit(0.0)), F.lit(0.0)), F.lit(50.0))
    w = F.least(F.greatest(F.coalesce(wind, F.lit(0.0)), F.lit(0.0)), F.lit(100.0))
    v = F.least(F.greatest(F.coalesce(visibility, F.lit(30.0)), F.lit(0.0)), F.lit(30.0))
    h = F.least(F.greatest(F.coalesce(humidity, F.lit(50.0)), F.lit(0.0)), F.lit(100.0))
    raw = 0.35 * p / 50.0 + 0.25 * w / 100.0 + 0.25 * (1.0 - v / 30.0) + 0.15 * h / 100.0
    return round_even(raw, 4)


def precip_intensity(precip: Column) -> Column:
    """Right-closed bins of precipitation (null read as 0); values outside every bin give null."""
    p = F.coalesce(precip, F.lit(0.0))
    return (
        F.when((p > -1) & (p <= 0), "none")
        .when((p > 0) & (p <= 2), "light")
        .when((p > 2) & (p <= 10), "moderate")
        .when((p > 10) & (p <= 50), "heavy")
        .when((p > 50) & (p <= 9999), "extreme")
    )


def weather_columns(df: DataFrame) -> dict[str, Column]:
    sev = severity_index(
        F.col("w_precipitation_mm"), F.col("w_wind_speed_kmh"), F.col("w_visibility_km"), F.col("w_humidity_pct")
    )
    return {
        "weather_severity_index": sev,
        "is_adverse_weather": F.when(sev > 0.4, 1).otherwise(0),
        "effective_visibility": F.col("w_visibility_km"),
        "precip_intensity_cat": precip_intensity(F.col("w_precipitation_mm")),
    }


def congestion_category(ratio: Column) -> Column:
    return (
        F.when((ratio > -0.01) & (ratio <= 0.1), "free_flow")
        .when((ratio > 0.1) & (ratio <= 0.3), "low")
        .when((ratio > 0.3) & (ratio <= 0.6), "moderate")
        .when((ratio > 0.6) & (ratio <= 1.01), "heavy")
    )


def traffic_columns(df: DataFrame) -> dict[str, Column]:
    ratio = F.try_divide(F.col("t_current_speed_kmh"), F.col("t_free_flow_speed_kmh"))
    speed_ratio = F.when(F.col("t_free_flow_speed_kmh") != 0, round_even(clip(ratio, 0.0, 1.0), 4))
    eff = F.col("t_congestion_ratio")
    return {
        "speed_ratio": speed_ratio,
        "congestion_ratio_eff": eff,
        "congestion_category": congestion_category(eff),
        "congestion_delay_factor": round_even(1.0 + F.coalesce(eff, F.lit(0.0)), 4),
    }


def package_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "weight_per_package": F.when(
            F.col("package_count") != 0,
            round_even(F.col("package_weight_kg") / F.col("package_count"), 4),
        )
    }


def distance_to_next_stop(stops: DataFrame) -> Column:
    """Haversine distance to the following row of the route, ordered by stop_sequence (nulls last), stop_id."""
    w = Window.partitionBy("route_id").orderBy(F.col("stop_sequence").asc_nulls_last(), F.col("stop_id"))
    d = haversine_km(
        F.col("latitude"), F.col("longitude"), F.lead("latitude").over(w), F.lead("longitude").over(w)
    )
    return round_even(d, 4)


def _with_missing(df: DataFrame, cols: list[str], types: dict[str, str]) -> DataFrame:
    missing = {c: F.lit(None).cast(types[c]) for c in cols if c not in df.columns}
    return df.withColumns(missing) if missing else df


_W_TYPES = {"w_precipitation_mm": "double", "w_wind_speed_kmh": "double", "w_visibility_km": "double",
            "w_humidity_pct": "double"}
_T_TYPES = {"t_current_speed_kmh": "double", "t_free_flow_speed_kmh": "double", "t_congestion_ratio": "double"}


def add_features(enriched: DataFrame) -> DataFrame:
    """Enriched stops followed by every derived feature column (one row per row).

    A ``distance_to_next_stop`` that the stops already carry is kept.
    """
    src = _with_missing(enriched, list(_W_TYPES), _W_TYPES)
    src = _with_missing(src, list(_T_TYPES), _T_TYPES)
    cols: dict[str, Column] = {}
    cols.update(calendar_columns(F.col("planned_arrival")))
    cols.update(weather_columns(src))
    cols.update(traffic_columns(src))
    cols.update(package_columns(src))
    known = "distance_to_next_stop" in enriched.columns
    cols["distance_to_next_stop"] = F.col("distance_to_next_stop") if known else distance_to_next_stop(src)
    return src.select(*[c for c in enriched.columns if c not in NEXT_STOP_FEATURES], *[c.alias(n) for n, c in cols.items()])
