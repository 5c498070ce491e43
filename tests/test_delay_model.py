"""Delay-model behaviour: beats the mean predictor, survives save and load, tolerates unseen levels.

The boosting rounds are reduced to keep the test quick; the registered job
trains with the full settings.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleetlens.operators import delay_model as M
from fleetlens.plans import model_jobs

QUICK = M.BoostingParams(rounds=20)


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    split = model_jobs.split_rows(spark, sf_small).persist()
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    model = M.fit_models([train], QUICK)[0]
    return split, train, test, model, model.preparation


def test_split_is_repeatable_and_near_share(spark, sf_small):
    a = model_jobs.split_training_rows(spark, sf_small).collect()
    b = model_jobs.split_training_rows(spark, sf_small).repartition(3).collect()
    def key(r):
        return r["route_id"], r["stop_id"], r["split"]

    assert sorted(map(key, a)) == sorted(map(key, b))
    n = len(a)
    tests = sum(r["split"] == "test" for r in a)
    assert abs(tests - 0.2 * n) <= 3 * (0.16 * n) ** 0.5 + 1


def test_exact_median_matches_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None, 5.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert M.exact_medians(df, ["x"])["x"] == float(np.median([v for v in vals if v is not None]))


def test_predicts_both_sides_better_than_the_mean(fitted):
    _, train, test, model, _ = fitted
    mean = train.agg(F.avg(M.LABEL)).first()[0]
    for side in (train, test):
        scored = M.raw_predictions(model, side)
        mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col(M.LABEL)))).first()[0]
        base = side.agg(F.avg(F.abs(F.lit(mean) - F.col(M.LABEL)))).first()[0]
        assert mae < base


def test_metrics_laws(spark, fitted):
    split, _, _, model, _ = fitted
    rows = {r["split"]: r for r in M.regression_metrics(M.raw_predictions(model, split)).collect()}
    assert rows["train"]["rows"] + rows["test"]["rows"] == split.count()
    assert all(r["r2"] <= 1 for r in rows.values())


def test_save_load_and_unseen_levels(spark, fitted, scratch):
    _, _, test, model, prep = fitted
    path = os.path.join(scratch, "model")
    M.save_model(spark, model, path)
    loaded = M.load_model(spark, path)
    a = sorted(r["prediction"] for r in M.raw_predictions(model, test).collect())
    b = sorted(r["prediction"] for r in M.raw_predictions(loaded, test).collect())
    assert a == b
    odd = test.limit(3).withColumn("road_type", F.lit("hovercraft")).drop("weather_condition")
    assert M.raw_predictions(loaded, odd).where(F.col("prediction").isNull()).count() == 0
    assert len(prep.input_names) == len(set(prep.input_names))
    assert loaded.preparation.input_names == prep.input_names


def test_deal_folds_sizes(spark, sf_small):
    rows = model_jobs.training_rows(spark, sf_small)
    dealt = M.deal_folds(rows, k=5, seed=42)
    sizes = sorted(r["count"] for r in dealt.groupBy("fold").count().collect())
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1
    assert sum(sizes) == rows.count()


def test_exact_medians_with_ties_and_even_counts(spark):
    rng = np.random.default_rng(5)
    n = 2001
    flag = (rng.random(n) < 0.1).astype(float)  # mostly zeros: the median sits in a huge tie
    cont = rng.normal(10, 3, n)
    few = rng.integers(0, 4, n).astype(float)
    rows = [(float(a), float(b), float(c) if i % 7 else None) for i, (a, b, c) in enumerate(zip(flag, cont, few))]
    df = spark.createDataFrame(rows, "flag double, cont double, few double")
    got = M.exact_medians(df, ["flag", "cont", "few"])
    assert got["flag"] == float(np.median(flag))
    assert got["cont"] == float(np.median(cont))
    assert got["few"] == float(np.median([r[2] for r in rows if r[2] is not None]))
    even = spark.createDataFrame([(float(v),) for v in cont[:1000]], "cont double")
    assert M.exact_medians(even, ["cont"])["cont"] == float(np.median(cont[:1000]))


def test_levels_may_hold_dots_and_backticks(spark, fitted):
    _, train, _, _, _ = fitted
    odd = train.withColumn("road_type", F.when(F.col("road_type") == "urban", "n.a.").when(F.col("road_type") == "rural", "a`b%2E").otherwise("x"))
    model = M.fit_models([odd], M.BoostingParams(rounds=1, max_depth=2))[0]
    prep = model.preparation
    names = [name for name, _ in M.feature_importance(model)]
    assert {"cat__road_type_n.a.", "cat__road_type_a`b%2E", "cat__road_type_x"} <= set(names) and len(names) == len(prep.input_names)
    assert M.raw_predictions(model, odd).where("prediction is null").isEmpty()


def test_medians_of_odd_columns(spark):
    rows = [(1e308, 5.0, None, float("nan"), 1.0), (-1e308, 5.0, None, 2.0, 2.0), (3.0, 5.0, None, 1.0, 1e300), (4.0, 5.0, None, 3.0, 1e-300)]
    df = spark.createDataFrame(rows, "wide double, same double, none double, nan double, far double")
    assert M.exact_medians(df, df.columns) == {"wide": 3.5, "same": 5.0, "none": None, "nan": 2.0, "far": 1.5}
    assert M.exact_medians(df.limit(0), ["wide"]) == {"wide": None}


def test_values_are_banded_where_they_lie(spark):
    df = spark.range(0, 5000, 1, 3).select(F.col("id").cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    bands = M.band_counts(df, {"x": (F.col("x"), 0.0, 4999.0), "y": (F.col("y"), 1.0, 5.0)})
    assert "Generate" not in bands._jdf.queryExecution().executedPlan().toString()  # no row for each value
    found = {(r["feature"], r["lo"]): (r["n"], r["hi"]) for r in bands.collect()}
    assert {k: v for k, v in found.items() if k[0] == "y"} == {("y", float(v)): (715 if v < 2 else 714, float(v)) for v in range(1, 6)}
    assert sum(n for (name, _), (n, _) in found.items() if name == "x") == 5000


def test_cross_validation_laws(spark, sf_small):
    row = model_jobs.cross_validate(spark, sf_small, params=M.BoostingParams(rounds=5)).first()
    assert row["folds"] == 5 == len(row["fold_mae"])
    assert row["mae_mean"] == pytest.approx(np.mean(row["fold_mae"])) and row["mae_std"] == pytest.approx(np.std(row["fold_mae"]))


def test_jobs_that_use_the_model(spark, sf_small, fitted, monkeypatch):
    """Predictions, their summary and their causes agree with each other and with the feature table."""
    monkeypatch.setattr(model_jobs, "delay_model", lambda *_: fitted[3])
    predicted = model_jobs.predict_delay(spark, sf_small).collect()
    values = [r.predicted_delay_min for r in predicted]
    assert min(values) >= 0 and all(v == round(v, 2) for v in values)
    assert len(values) == model_jobs.feature_table(spark, sf_small).count()
    summary = model_jobs.prediction_summary(spark, sf_small).first()
    assert (summary.rows, summary.min_delay, summary.max_delay) == (len(values), min(values), max(values))
    assert summary.mean_delay == pytest.approx(np.mean(values))
    causes = model_jobs.explain_delays(spark, sf_small).collect()
    assert sorted((r.stop_id, r.predicted_delay_min) for r in causes) == sorted((r.stop_id, r.predicted_delay_min) for r in predicted)
    info = model_jobs.model_info(spark, sf_small).first()
    assert info.n_inputs == model_jobs.impute_and_scale(spark, sf_small).where("kept").count() + model_jobs.category_levels(spark, sf_small).count()
