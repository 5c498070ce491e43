"""Delay model: training rows, repeatable split, input preparation, boosted trees, scoring.

The input preparation is fitted with aggregates and applied as column expressions. The trees
come from ``boosting``; scoring runs them over Arrow batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import round_even
from fleetlens.operators import boosting
from fleetlens.operators.boosting import BoostingParams
from fleetlens.plans.session import ship_package

LABEL = "delay_at_stop_min"

# Numeric candidate inputs (stop, package, weather, traffic and calendar columns).
NUMERIC_CANDIDATES = [
    "stop_sequence", "distance_from_prev_km", "distance_to_next_stop", "planned_service_min",
    "planned_travel_min", "package_count", "package_weight_kg", "weight_per_package", "delay_probability",
    "w_temperature_c", "temperature_c", "w_precipitation_mm", "precipitation_mm", "w_wind_speed_kmh",
    "wind_speed_kmh", "w_visibility_km", "visibility_km", "w_humidity_pct", "humidity_pct",
    "w_delay_risk_score", "weather_severity_index", "effective_visibility", "t_congestion_ratio",
    "congestion_ratio_eff", "t_free_flow_speed_kmh", "t_current_speed_kmh", "speed_ratio",
    "congestion_delay_factor", "incident_severity", "hour_of_day", "day_of_week", "month", "day_of_month",
    "is_rush_hour", "is_weekend",
]

# Categorical candidate inputs.
CATEGORICAL_CANDIDATES = [
    "road_type", "vehicle_type", "weather_condition", "w_weather_condition", "traffic_level",
    "t_traffic_level", "time_of_day_category", "congestion_category", "precip_intensity_cat",
    "w_road_surface_condition", "w_precipitation_type",
]

MISSING_LEVEL = "missing"

#: Bands in which the search for a median counts values at a time.
MEDIAN_BANDS = 1024

#: The most training rows in a partition, about.
PARTITION_ROWS = 500_000


#: Bins of a numeric input, with about as many training rows in each.
NUMERIC_BINS = 32

#: Errors above this share of the labels' distances from their median pull a tree no harder than errors at it.
REACH_SHARE = 0.9


def training_rows(features: DataFrame) -> DataFrame:
    """Labelled feature rows with the candidate inputs that exist, values unchanged."""
    num = [c for c in NUMERIC_CANDIDATES if c in features.columns]
    cat = [c for c in CATEGORICAL_CANDIDATES if c in features.columns]
    return features.where(F.col(LABEL).isNotNull()).select("route_id", "stop_id", LABEL, *num, *cat)


def split_training_rows(rows: DataFrame, seed: int = 42, test_share: float = 0.2, by: str = "row") -> DataFrame:
    """Adds ``split`` ('train'/'test') from a hash of the seed and the row's values (or its route_id).

    Copies of a row share a side and the split does not depend on partitioning.
    """
    if by == "route":
        h = F.xxhash64(F.lit(seed), F.col("route_id"))
    else:
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    u = F.pmod(h, F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return rows.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count); null without a finite value.

    Every pass counts the values of each column in equal bands between two bounds and goes on with the band that
    holds the middle, until a band has one distinct value. At most ``MEDIAN_BANDS`` rows a
    column reach the driver in a pass, at any size of the data.
    """
    values = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")) for c in cols}
    if not cols:
        return {}
    first = df.agg(*[F.struct(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).alias(c)
                     for c, v in values.items()]).first()
    out: dict[str, float | None] = {c: None for c in cols}
    # Of each unsettled column: bounds, values below them, and the ranks of the two middle values.
    search = {c: (first[c]["lo"], first[c]["hi"], 0, (first[c]["n"] - 1) // 2, first[c]["n"] // 2)
              for c in cols if first[c]["n"]}
    while search:
        for c in [c for c, (lo, hi, *_) in search.items() if lo == hi]:
            out[c] = search.pop(c)[0]
        bands: dict[str, list] = {c: [] for c in search}
        for row in band_counts(df, {c: (values[c], lo, hi) for c, (lo, hi, *_) in search.items()}).collect() if search else []:
            bands[row["feature"]].append(row)
        for c, found in bands.items():
            found.sort(key=lambda band: band["lo"])
            _, _, seen, low, high = search[c]
            for number, band in enumerate(found):
                if seen + band["n"] > high:
                    search[c] = (band["lo"], band["hi"], seen, low, high)
                    break
                seen += band["n"]
                if seen > low:  # the middle values are the last one of this band and the first one of the next
                    out[c] = (band["hi"] + found[number + 1]["lo"]) / 2.0
                    del search[c]
                    break
    return out


def band_counts(df: DataFrame, search: dict[str, tuple[Column, float, float]]) -> DataFrame:
    """Count, least and greatest value in each band of each column.

    Every task counts the bands of its rows, so only its counts are shuffled, not the values.
    """
    ship_package(df.sparkSession)
    names, bounds = list(search), [(lo, hi) for _, lo, hi in search.values()]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = (len(bounds), MEDIAN_BANDS)
        n, least, greatest = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for rows in batches:
            for i, (lo, hi) in enumerate(bounds):
                x = rows[f"v{i}"].to_numpy(np.float64)
                x = x[(x >= lo) & (x <= hi)]
                half = 1.0 if hi - lo < float("inf") else 0.5  # very wide bounds overflow when subtracted
                share = (x * half - lo * half) / (hi * half - lo * half)
                band = np.minimum(np.floor(share * MEDIAN_BANDS), MEDIAN_BANDS - 1).astype(np.int64)
                n[i] += np.bincount(band, minlength=MEDIAN_BANDS)
                np.minimum.at(least[i], band, x)
                np.maximum.at(greatest[i], band, x)
        column, band = np.nonzero(n)
        yield pd.DataFrame({"column": column, "band": band, "n": n[column, band], "lo": least[column, band], "hi": greatest[column, band]})

    values = df.select(*[value.alias(f"v{i}") for i, (value, _, _) in enumerate(search.values())])
    bands = values.mapInPandas(counted, "column int, band int, n long, lo double, hi double").groupBy("column", "band")
    found = bands.agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return found.withColumn("feature", F.element_at(F.lit(names), F.col("column") + 1))


@dataclass
class Preparation:
    """Fitted input preparation: numeric statistics and categorical levels."""

    numeric: list[tuple[str, int, float | None, float | None, float | None]]  # feature, non_null, median, mean, std
    levels: list[tuple[str, str, int, int]]  # feature, level, index, rows

    @property
    def kept_numeric(self) -> list[str]:
        return [f for f, _, med, _, _ in self.numeric if med is not None]

    @property
    def input_names(self) -> list[str]:
        return [f"num__{f}" for f in self.kept_numeric] + [f"cat__{f}_{level}" for f, level, _, _ in self.levels]

    @property
    def levels_of(self) -> dict[str, list[str]]:
        """The levels of each categorical input, in order."""
        found: dict[str, list[str]] = {}
        for feature, level, _, _ in self.levels:
            found.setdefault(feature, []).append(level)
        return found

    def columns(self, blank: Iterable[str] = ()) -> list[Column]:
        """The prepared inputs: numbers imputed and scaled, then for each category the 1-based place of its level, 0 if unknown.

        Inputs in ``blank`` count as null.
        """
        def value(feature: str, kind: str) -> Column:
            return (F.lit(None) if feature in blank else F.col(feature)).cast(kind)

        numbers = [(F.coalesce(value(f, "double"), F.lit(median)) - F.lit(mean)) / F.lit(std)
                   for f, _, median, mean, std in self.numeric if median is not None]
        places = [F.array_position(F.lit(levels), F.coalesce(value(f, "string"), F.lit(MISSING_LEVEL))).cast("double")
                  for f, levels in self.levels_of.items()]
        return numbers + places


def fit_numeric(train: DataFrame) -> list[tuple[str, int, float | None, float | None, float | None]]:
    """Median, then mean and population deviation after imputing the median (deviation 0 -> 1)."""
    cols = [c for c in NUMERIC_CANDIDATES if c in train.columns]
    meds = exact_medians(train, cols)
    counts = train.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first().asDict() if cols else {}
    live = [c for c in cols if meds[c] is not None]
    imputed = {c: F.coalesce(F.col(c).cast("double"), F.lit(meds[c])) for c in live}
    means = train.agg(*[F.avg(e).alias(c) for c, e in imputed.items()]).first().asDict() if live else {}
    stds = (
        train.agg(*[F.sqrt(F.avg(F.pow(e - F.lit(means[c]), 2))).alias(c) for c, e in imputed.items()]).first().asDict()
        if live else {}
    )
    out = []
    for c in cols:
        if meds[c] is None:
            out.append((c, int(counts[c]), None, None, None))
        else:
            std = stds[c]
            out.append((c, int(counts[c]), meds[c], means[c], std if std and std > 0 else 1.0))
    return out


def level_counts(train: DataFrame) -> DataFrame:
    """Rows per (feature, level) of the categorical candidates, null as 'missing', with byte-order index."""
    cats = [c for c in CATEGORICAL_CANDIDATES if c in train.columns]
    if not cats:
        return train.sparkSession.createDataFrame([], "feature string, level string, index int, rows bigint")
    long = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"),
                                                                       F.lit(MISSING_LEVEL)).alias("level"))
                      for c in cats])
        ).alias("p")
    ).select("p.feature", "p.level")
    counts = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("feature").orderBy(F.col("level").cast("binary"))
    return counts.select("feature", "level", (F.row_number().over(w) - 1).cast("int").alias("index"), "rows")


def fit_preparation(train: DataFrame) -> Preparation:
    levels = [(r["feature"], r["level"], r["index"], r["rows"]) for r in level_counts(train).collect()]
    levels.sort(key=lambda t: (CATEGORICAL_CANDIDATES.index(t[0]), t[2]))
    return Preparation(fit_numeric(train), levels)


def preparation_frame(spark, prep: Preparation) -> DataFrame:
    return spark.createDataFrame(
        [(f, n, med, mean, std, med is not None) for f, n, med, mean, std in prep.numeric],
        "feature string, non_null bigint, median double, mean double, std double, kept boolean",
    )


def levels_frame(spark, prep: Preparation) -> DataFrame:
    return spark.createDataFrame(prep.levels, "feature string, level string, index int, rows bigint")


@dataclass
class DelayModel:
    """A fitted model: input preparation, bounds of the numeric inputs' bins, starting value and trees."""

    preparation: Preparation
    bounds: list[list[float]]
    start: float
    trees: list[boosting.Tree]
    params: BoostingParams

    @property
    def inputs(self) -> boosting.Inputs:
        return _binned_inputs(self.preparation, self.bounds)

    def step_of(self, feature: str, value: Column) -> Column:
        """The bin of a numeric input's value: predictions are the same for all values of a bin."""
        for (name, _, _, mean, std), bounds in zip((x for x in self.preparation.numeric if x[2] is not None), self.bounds):
            if name == feature:
                return reduce(Column.__add__, [((value - F.lit(mean)) / F.lit(std) > bound).cast("int") for bound in bounds], F.lit(0))
        return F.lit(0)

    def to_json(self) -> str:
        trees = [[part.tolist() for part in (t.feature, t.bin, t.gain, t.value)] for t in self.trees]
        return json.dumps({"numeric": self.preparation.numeric, "levels": self.preparation.levels, "bounds": self.bounds,
                           "start": self.start, "params": asdict(self.params), "trees": trees})

    @classmethod
    def from_json(cls, text: str) -> DelayModel:
        has = json.loads(text)
        trees = [boosting.Tree(np.array(f, np.int32), np.array(b, np.int32), np.array(g), np.array(v)) for f, b, g, v in has["trees"]]
        preparation = Preparation([tuple(x) for x in has["numeric"]], [tuple(x) for x in has["levels"]])
        return cls(preparation, has["bounds"], has["start"], trees, BoostingParams(**has["params"]))


def save_model(spark: SparkSession, model: DelayModel, path: str) -> None:
    """Writes the model as one line of JSON to a new folder."""
    spark.createDataFrame([(model.to_json(),)], "value string").coalesce(1).write.text(path)


def load_model(spark: SparkSession, path: str) -> DelayModel:
    return DelayModel.from_json(spark.read.text(path).first()["value"])


def _binned_inputs(preparation: Preparation, bounds: list[list[float]]) -> boosting.Inputs:
    levels = [len(names) + 1 for names in preparation.levels_of.values()]
    return boosting.Inputs(np.array([len(b) + 1 for b in bounds] + levels), np.array([False] * len(bounds) + [True] * len(levels)))


def _bins(columns: Iterable[pd.Series], bounds: list[list[float]], widest: int) -> np.ndarray:
    """The bin of every value, one row for each input; a value equal to a bound lies below it."""
    kind = np.min_scalar_type(widest)
    return np.stack([(np.searchsorted(bounds[i], x) if i < len(bounds) else np.asarray(x)).astype(kind)
                     for i, x in enumerate(columns)])


def _training_blocks(train: DataFrame, number: int, preparation: Preparation, bounds: list[list[float]], start: float, parts: int):
    """The training rows as blocks of bins."""
    inputs = preparation.columns()
    count = len(inputs)
    widest = int(_binned_inputs(preparation, bounds).widths.max())

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                bins = _bins((rows[f"i{i}"] for i in range(count)), bounds, widest)
                yield pd.DataFrame({"bins": [bins.tobytes()], "kind": [bins.dtype.str], "label": [rows["label"].to_numpy().tobytes()],
                                    "key": [rows["key"].to_numpy().tobytes()]})

    def block(row) -> boosting.Block:
        label = np.frombuffer(row["label"])
        return boosting.Block(number, np.frombuffer(row["bins"], row["kind"]).reshape(count, -1), label,
                              np.full(len(label), start), np.frombuffer(row["key"], np.uint64))

    rows = train.select(*[c.alias(f"i{i}") for i, c in enumerate(inputs)], F.col(LABEL).cast("double").alias("label"),
                        F.xxhash64(*train.columns).alias("key"))
    return rows.repartition(parts).mapInPandas(binned, "bins binary, kind string, label binary, key binary").rdd.map(block)


def fit_models(trains: list[DataFrame], params: BoostingParams = BoostingParams()) -> list[DelayModel]:
    """One model for each set of labelled rows; all grow their trees together, in the same jobs."""
    spark = trains[0].sparkSession
    ship_package(spark)

    def prepared(item: tuple[int, DataFrame]):
        number, train = item
        train = train.where(F.col(LABEL).isNotNull())
        preparation = fit_preparation(train)
        numbers = preparation.columns()[: len(preparation.kept_numeric)]
        shares = [i / NUMERIC_BINS for i in range(1, NUMERIC_BINS)]
        start = exact_medians(train, [LABEL])[LABEL] or 0.0
        found = train.agg(F.count("*"), F.percentile_approx(F.abs(F.col(LABEL) - start), REACH_SHARE),
                          *[F.percentile_approx(c, shares) for c in numbers]).first()
        bounds = [sorted(set(b or [])) for b in found[2:]]
        parts = max(-(-spark.sparkContext.defaultParallelism // len(trains)), found[0] // PARTITION_ROWS)
        blocks = _training_blocks(train, number, preparation, bounds, start, parts)
        return DelayModel(preparation, bounds, start, [], params), blocks, found[0], max(found[1] or 0.0, boosting.GRADIENT_UNIT)

    with ThreadPoolExecutor(len(trains)) as pool:
        models, blocks, counts, reach = zip(*pool.map(prepared, enumerate(trains)))
    grown = boosting.boost(spark.sparkContext.union(list(blocks)), list(counts), [m.inputs for m in models], list(reach), params)
    for model, trees in zip(models, grown):
        model.trees = trees
    return list(models)


def align_inputs(df: DataFrame, model: DelayModel) -> DataFrame:
    """Add model inputs that the frame lacks as nulls of the right kind."""
    numbers = {f: "double" for f in model.preparation.kept_numeric}
    needed = {f: kind for f, kind in (numbers | dict.fromkeys(model.preparation.levels_of, "string")).items() if f not in df.columns}
    return df.withColumns({f: F.lit(None).cast(kind) for f, kind in needed.items()}) if needed else df


def predictor(model: DelayModel) -> Callable[..., Column]:
    """A function that gives the model's output column, with the inputs named in its argument blanked."""
    inputs, bounds, start, trees = model.inputs, model.bounds, model.start, model.trees

    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            bins = _bins(columns, bounds, int(inputs.widths.max()))
            yield pd.Series(start + sum(tree.value[tree.nodes_of(bins, inputs)] for tree in trees) + np.zeros(bins.shape[1]))

    scores = F.pandas_udf(predict, "double")
    return lambda blank=(): scores(*model.preparation.columns(blank))


def raw_predictions(model: DelayModel, df: DataFrame) -> DataFrame:
    """Model output ``prediction`` appended to the (aligned) input rows."""
    ship_package(df.sparkSession)
    return align_inputs(df, model).withColumn("prediction", predictor(model)())


#: Inputs by what they describe; all others describe the stop itself.
WEATHER_INPUTS = [c for c in NUMERIC_CANDIDATES + CATEGORICAL_CANDIDATES if c.startswith("w_")] + [
    "temperature_c", "precipitation_mm", "wind_speed_kmh", "visibility_km", "humidity_pct", "weather_severity_index",
    "effective_visibility", "weather_condition", "precip_intensity_cat"]
TRAFFIC_INPUTS = [c for c in NUMERIC_CANDIDATES + CATEGORICAL_CANDIDATES if c.startswith("t_")] + [
    "congestion_ratio_eff", "speed_ratio", "congestion_delay_factor", "incident_severity", "traffic_level", "congestion_category"]
TIME_INPUTS = ["hour_of_day", "day_of_week", "month", "day_of_month", "is_rush_hour", "is_weekend", "time_of_day_category"]
INPUT_GROUPS = {"weather": WEATHER_INPUTS, "traffic": TRAFFIC_INPUTS, "time": TIME_INPUTS}
INPUT_GROUPS["stop"] = [c for c in NUMERIC_CANDIDATES + CATEGORICAL_CANDIDATES if not any(c in group for group in INPUT_GROUPS.values())]


def explained_predictions(model: DelayModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_delay_min``, and for each group of inputs the minutes that the prediction loses without it.

    ``main_cause`` is the group with the largest effect, of equal ones the first, or null if none is above 0.
    """
    ship_package(df.sparkSession)
    predict, names = predictor(model), {group: f"{group}_min" for group in INPUT_GROUPS}
    scored = align_inputs(df, model).withColumns({"prediction": predict()} | {names[g]: predict(inputs) for g, inputs in INPUT_GROUPS.items()})
    # Adding 0 turns a negative zero into a plain one.
    scored = scored.withColumns({name: round_even(F.col("prediction") - F.col(name), 2) + 0.0 for name in names.values()})
    most = F.greatest(*names.values())
    cause = F.coalesce(*[F.when((F.col(name) == most) & (most > 0), group) for group, name in names.items()])
    return scored.withColumns({"predicted_delay_min": predicted_delay(F.col("prediction")), "main_cause": cause}).drop("prediction")


def predicted_delay(prediction: Column) -> Column:
    """Expected minutes of delay: never negative, 2 decimals."""
    return round_even(F.greatest(prediction, F.lit(0.0)), 2)


def regression_metrics(scored: DataFrame, group: str = "split") -> DataFrame:
    """MAE, RMSE and R^2 of raw predictions per group, 4 decimals."""
    err = F.col("prediction") - F.col(LABEL)
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(LABEL).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, 1.0 - F.col("_mse") / F.col("_var"))
    return agg.select(
        group, F.col("rows").cast("bigint"), round_even(F.col("_mae"), 4).alias("mae"),
        round_even(F.sqrt("_mse"), 4).alias("rmse"), round_even(r2, 4).alias("r2"),
    )


def verdict(train_mae: Column, test_mae: Column) -> Column:
    """overfit when test MAE exceeds train MAE by 5; else production (< 5), acceptable (< 15) or poor."""
    return (
        F.when(test_mae - train_mae > 5, "overfit")
        .when(test_mae < 5, "production")
        .when(test_mae < 15, "acceptable")
        .otherwise("poor")
    )


def feature_importance(model: DelayModel) -> list[tuple[str, float]]:
    """What the cuts at each encoded input gained, as shares of all gains."""
    numeric, levels = model.preparation.kept_numeric, list(model.preparation.levels_of.items())
    gains = dict.fromkeys(model.preparation.input_names, 0.0)
    for tree in model.trees:
        for node in np.flatnonzero(tree.feature >= 0):
            at = int(tree.feature[node])
            if at < len(numeric):
                name = f"num__{numeric[at]}"
            else:
                feature, names = levels[at - len(numeric)]
                name = f"cat__{feature}_{names[tree.bin[node] - 1]}"
            gains[name] += float(tree.gain[node])
    total = sum(gains.values()) or 1.0
    return [(name, gain / total) for name, gain in gains.items()]


def importance_frame(spark, model: DelayModel) -> DataFrame:
    df = spark.createDataFrame(feature_importance(model), "feature string, importance double")
    total = F.sum("importance").over(Window.partitionBy())
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = df.withColumn("share_pct", F.when(total > 0, round_even(F.col("importance") / total * 100.0, 2))
                           .otherwise(F.lit(0.0)))
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("feature", "importance", "share_pct", "rank", (F.col("rank") <= 5).alias("top5"))


def model_description(spark, model: DelayModel) -> DataFrame:
    return spark.createDataFrame(
        [(len(model.trees), model.params.max_depth, model.params.learning_rate, LABEL, len(model.preparation.input_names))],
        "n_trees int, max_depth int, learning_rate double, label string, n_inputs int",
    )


def deal_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffle rows by a seeded hash and deal them round-robin into ``k`` folds (sizes differ by <= 1).

    The deal needs a global row index; it is built without a single-partition
    window: rows are range-partitioned and sorted by the hash, each partition's
    row count is collected (one number per partition), and the index is the
    partition's offset plus the row's place in its partition.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    keyed = keyed.withColumn("_t", F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in rows.columns]))
    parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = keyed.repartitionByRange(parts, "_h", "_t").sortWithinPartitions("_h", "_t")
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = ordered.groupBy((F.col("_mid") / F.lit(1 << 33)).cast("long").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n")).collect()
    offsets, acc = [], 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(r["_pid"]), acc))
        acc += int(r["_n"])
    off = spark.createDataFrame(offsets, "_pid long, _off long")
    pid = (F.col("_mid") / F.lit(1 << 33)).cast("long")
    with_pid = ordered.withColumn("_pid", pid)
    idx = F.col("_off") + (F.col("_mid") - F.col("_pid") * F.lit(1 << 33))
    return with_pid.join(F.broadcast(off), "_pid").withColumn("fold", (idx % k).cast("int")).drop(
        "_h", "_t", "_mid", "_pid", "_off")
