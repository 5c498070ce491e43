"""Delay-model jobs: training set, split, preparation, training, validation, scoring and reports.

The trained model and its reports are written once per input folder under
the workspace (see ``workspace``) and reused by every job that scores with it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import delay_model as M
from fleetlens.plans import workspace
from fleetlens.plans.enrichment_jobs import feature_table
from fleetlens.sources.catalog import TABLE_ORDER

SEED = 42
TEST_SHARE = 0.2


def model_area(spark: SparkSession, data_dir: str, params: M.BoostingParams = M.BoostingParams()) -> str:
    fp = workspace.input_fingerprint(spark, data_dir, TABLE_ORDER[:4])
    tag = f"r{params.rounds}-d{params.max_depth}-s{params.seed}"
    return workspace.dataset_area(spark, data_dir, f"model-{fp}-{tag}")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with the 46 candidate inputs: the delay model's training set."""
    return M.training_rows(feature_table(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, by: str = "row") -> DataFrame:
    return M.split_training_rows(training_rows(spark, data_dir), seed=SEED, test_share=TEST_SHARE, by=by)


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test split of the training rows."""
    return split_rows(spark, data_dir).select("route_id", "stop_id", "split")


def _train_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(F.col("split") == "train").drop("split")


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median imputation and population-deviation scaling fitted on the train side."""
    return M.preparation_frame(spark, M.Preparation(M.fit_numeric(_train_side(spark, data_dir)), []))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each categorical input on the train side, null as 'missing', in byte order."""
    return M.level_counts(_train_side(spark, data_dir))


def delay_model(spark: SparkSession, data_dir: str, retrain: bool = False,
                params: M.BoostingParams = M.BoostingParams()) -> M.DelayModel:
    """The trained delay model for a data folder, trained and saved on first use.

    Training writes the metrics of both sides (JSON), the feature importances (CSV) and, last, the model
    itself side by side in a new folder; later calls load the saved model.
    """
    area = model_area(spark, data_dir, params)
    saved = None if retrain else workspace.complete_copy(spark, area, "model")
    if saved is None:
        saved = f"{area}/{uuid.uuid4().hex}"
        split = split_rows(spark, data_dir)
        train = split.where(F.col("split") == "train").drop("split").persist()
        model = M.fit_models([train], params)[0]
        train.unpersist()
        _metrics(model, split).coalesce(1).write.json(f"{saved}/metrics")
        M.importance_frame(spark, model).coalesce(1).write.option("header", True).csv(f"{saved}/importance")
        M.save_model(spark, model, f"{saved}/model")
    return M.load_model(spark, f"{saved}/model")


def _metrics(model: M.DelayModel, split: DataFrame) -> DataFrame:
    scored = M.raw_predictions(model, split)
    m = M.regression_metrics(scored)
    both = Window.partitionBy()  # the two metric rows, train and test
    train_mae = F.max(F.when(F.col("split") == "train", F.col("mae"))).over(both)
    test_mae = F.max(F.when(F.col("split") == "test", F.col("mae"))).over(both)
    return m.select("split", "rows", "mae", "rmse", "r2", M.verdict(train_mae, test_mae).alias("verdict"))


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the delay model and report MAE, RMSE, R^2 and the verdict per split."""
    model = delay_model(spark, data_dir)
    return _metrics(model, split_rows(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded inputs of the delay model by importance, with shares and the top five."""
    return M.importance_frame(spark, delay_model(spark, data_dir))


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree count, depth, learning rate, label and input count of the saved (and reloaded) model."""
    return M.model_description(spark, delay_model(spark, data_dir))


def predict_features(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_delay_min`` appended (inputs absent from ``rows`` read as null)."""
    model = delay_model(spark, data_dir)
    return M.raw_predictions(model, rows).withColumn(
        "predicted_delay_min", M.predicted_delay(F.col("prediction"))).drop("prediction")


def predict_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected minutes of delay for every row of the feature table."""
    scored = predict_features(spark, data_dir, feature_table(spark, data_dir))
    return scored.select("route_id", "stop_id", "predicted_delay_min")


def explain_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each stop is expected to be late: the minutes that weather, traffic, time and the stop itself add."""
    scored = M.explained_predictions(delay_model(spark, data_dir), feature_table(spark, data_dir))
    return scored.select("route_id", "stop_id", "predicted_delay_min", *[f"{group}_min" for group in M.INPUT_GROUPS], "main_cause")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of the batch predictions."""
    p = predict_delay(spark, data_dir)
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("predicted_delay_min").alias("mean_delay"),
        F.min("predicted_delay_min").alias("min_delay"),
        F.max("predicted_delay_min").alias("max_delay"),
    )


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5,
                   params: M.BoostingParams = M.BoostingParams()) -> DataFrame:
    """Five shuffled folds; preparation and model refitted on the other folds; MAE per fold.

    The models of all folds grow together, in the same jobs.
    """
    workspace.workspace_root(spark)
    dealt = M.deal_folds(training_rows(spark, data_dir), k=folds, seed=SEED)
    models = M.fit_models([dealt.where(F.col("fold") != k).drop("fold") for k in range(folds)], params)
    scored = [M.raw_predictions(model, dealt.where(F.col("fold") == k)).select("fold", "prediction", M.LABEL)
              for k, model in enumerate(models)]
    errors = reduce(DataFrame.unionAll, scored).groupBy("fold").agg(F.avg(F.abs(F.col("prediction") - F.col(M.LABEL))).alias("mae"))
    maes = [row["mae"] for row in errors.sort("fold").collect()]
    mean = sum(maes) / len(maes)
    std = (sum((m - mean) ** 2 for m in maes) / len(maes)) ** 0.5
    return spark.createDataFrame([(folds, maes, mean, std)],
                                 "folds int, fold_mae array<double>, mae_mean double, mae_std double")


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stops carry a usable delay label, their share, and the label's spread."""
    from fleetlens.sources.text_tables import load_typed

    stops = load_typed(spark, data_dir, "route_stops")
    y = F.col(M.LABEL)
    return stops.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(y).alias("labelled_rows"),
        F.min(y).alias("min_delay"),
        F.avg(y).alias("mean_delay"),
        F.max(y).alias("max_delay"),
        F.stddev_samp(y).alias("std_delay"),
    ).select(
        "total_rows", "labelled_rows",
        (F.col("labelled_rows") / F.col("total_rows")).alias("labelled_share"),
        "min_delay", "mean_delay", "max_delay", "std_delay",
    )
