"""One MLlib random forest per forecast horizon, trained on pooled data from all sensors.

MLlib builds the trees level by level across all partitions, so no task needs the full training
set. Only the trees are collected to the driver. They are fitted, saved and released a few horizons
at a time, and are serialized with the tasks so that scoring needs no shuffle.

Examples are rows with the array columns `features` and `labels`, with one label per horizon.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.literals import array_sql
from hazecast.models.paths import BASE_AXIS, MAX_DEPTH, read_leaf_contributions
from hazecast.models.saving import saved_record, saving
from hazecast.operators.rows import union_by_name
from hazecast.session import cached, concurrently, truncate_lineage, new_scratch_path
from hazecast.sources.journal import copy_folder
from hazecast.sources.tables import stage

Trees = RandomForestRegressionModel

# Node budget for the horizons held in memory together. At least one horizon is always loaded.
NODES_AT_ONCE = 1_000_000

_MODEL_KIND = "pooled"
# Fraction of the features considered at each split.
_FEATURE_SUBSET_FRACTION = "0.5"
_HORIZON_BATCH_SIZE = 8
_ROWS_PER_TASK = 100_000
# Above this task count, rows per task scale with the ensemble's node count, up to a limit.
_FEW_TASKS = 12
_ROWS_PER_NODE = 8
_MAX_ROWS_PER_TASK = 700_000
# At this many rows per core, the cached data of two concurrent fits takes about 1 GB per core.
_OVERLAP_ROWS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for each horizon's ensemble.

    A leaf needs at least `min_leaf` rows, and a node needs at least `min_split` rows to be split.
    MLlib supports only the leaf limit, so it is raised to at least half of `min_split`. If
    `max_depth` is unset, MLlib's maximum depth of 30 applies.
    """

    n_trees: int = 200
    max_depth: int | None = None
    seed: int = 42
    min_leaf: int = 1
    min_split: int = 2

    def __post_init__(self) -> None:
        min_size = min(self.n_trees, self.min_leaf, self.min_split - 1)
        if min_size < 1 or self.seed < 0 or not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"sizes must be positive and the depth at most {MAX_DEPTH}: {self}"
            )

    @property
    def depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the node count of an ensemble trained on `n_rows` rows."""
        return 2 * self.n_trees * min(2**self.depth, max(n_rows // self.min_leaf, 1))

    def n_tasks(self, n_rows: int) -> int:
        """Return the number of tasks to use when training on `n_rows` rows.

        Each task shuffles one histogram per node regardless of its row count, so large ensembles
        use fewer, larger tasks.
        """
        rows_per_task = min(
            _ROWS_PER_NODE * self.most_nodes(n_rows), _MAX_ROWS_PER_TASK
        )
        return min(
            1 + n_rows // _ROWS_PER_TASK, max(1 + n_rows // rows_per_task, _FEW_TASKS)
        )

    def estimator(self, horizon: int) -> RandomForestRegressor:
        """Build the MLlib estimator for one horizon, seeded only by `self.seed` and `horizon`."""
        return RandomForestRegressor(
            featuresCol="_vector",
            numTrees=self.n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=max(self.min_leaf, math.ceil(self.min_split / 2)),
            featureSubsetStrategy=_FEATURE_SUBSET_FRACTION,
            seed=(self.seed << 32) + (horizon << 20),
        )


@dataclass(frozen=True)
class Ensemble:
    """Metadata for one horizon's saved trees: location, size and mean training label."""

    folder: str
    max_depth: int
    n_nodes: int
    label_mean: float


def _feature_vector(n_features: int) -> Column:
    """Validate `features` and convert it to an MLlib vector.

    MLlib rejects infinities, so they are clamped to large values that split the same way.
    """
    clamped_sql = "transform(features, value -> greatest(least(value, 1e300), -1e300))"
    error_sql = f"raise_error('the model needs {n_features} features in every row, none missing')"
    is_complete = f"size(features) = {n_features} AND size(array_compact(features)) = {n_features}"
    # Fast path: most rows skip the lambda. With no match, array_contains returns null only if the
    # array contains a null, so it acts as a null check.
    is_valid = f"""size(features) = {n_features} AND NOT array_contains(features, 1e301)
        AND array_min(features) >= -1e300 AND array_max(features) <= 1e300"""
    features_sql = f"CASE WHEN {is_valid} THEN features WHEN {is_complete} THEN {clamped_sql} ELSE {error_sql} END"
    return array_to_vector(F.expr(features_sql)).alias("_vector")


def _int_array(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<int>")


def _unfused_array(outputs: Iterable[Column], element_type: str) -> Column:
    """Combine the outputs of multiple models into an array column.

    The lambda stops Spark codegen from fusing the calls into a method too large for the JVM to compile.
    """
    return F.transform(F.array(*outputs), lambda output: output.cast(element_type))


def _max_concurrent_fits(spark: SparkSession, n_rows: int, n_tasks: int) -> int:
    """Return how many concurrent fits of `n_tasks` tasks each keep the cores busy.

    A fit leaves its cores idle between tree levels, so the cores are oversubscribed by 2x.
    Each fit caches its own copy of the data, so very large fits run alone: their idle time is
    negligible, and a second copy could spill both to disk, forcing deserialization at every level.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if n_rows > n_cores * _OVERLAP_ROWS_PER_CORE:
        return 1
    return min(max(2 * n_cores // n_tasks, 2), _HORIZON_BATCH_SIZE)


@dataclass(frozen=True)
class Forest:
    """A saved multi-horizon model. `ensembles` is empty if there were no training rows."""

    spark: SparkSession
    feature_names: tuple[str, ...]
    horizons: tuple[int, ...]
    settings: ForestSettings
    n_train: int
    ensembles: Mapping[int, Ensemble]
    _in_memory: dict[int, Trees] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_names: Sequence[str],
        horizons: Sequence[int],
        settings: ForestSettings = ForestSettings(),
        location: str | None = None,
    ) -> "Forest":
        """Fit and save to `location` (default: a shared scratch path), overwriting any model there.

        Rows are partitioned and sorted by value, so the trees depend only on the data and settings.
        `examples` is read twice, so it should be materialized or cached.
        """
        spark, names, horizons = (
            examples.sparkSession,
            tuple(feature_names),
            tuple(horizons),
        )
        mean_exprs = (f"avg(labels[{index}])" for index in range(len(horizons)))
        n_train, *label_means = examples.selectExpr("count(*)", *mean_exprs).first()
        max_in_memory = max(NODES_AT_ONCE // settings.most_nodes(n_train), 1)
        n_tasks = settings.n_tasks(n_train)
        train_df = examples.repartition(n_tasks, "features").sortWithinPartitions(
            "features", "labels"
        )
        # Cache each label as a separate column so that a fit decodes only the one it needs.
        labels = (
            F.expr(f"labels[{index}] AS _label_{index}")
            for index in range(len(horizons))
        )
        train_df = train_df.select(_feature_vector(len(names)), *labels)
        in_memory = {}

        def fit_horizon(index: int, folder: str) -> Ensemble:
            labelled_df = train_df.selectExpr("_vector", f"_label_{index} AS label")
            trees = settings.estimator(horizons[index]).fit(labelled_df)
            trees.save(folder)
            if max_in_memory >= len(horizons):
                in_memory[horizons[index]] = trees
            return Ensemble(
                folder, settings.depth, trees.totalNumNodes, label_means[index]
            )

        location = location or new_scratch_path(spark, "model")
        with saving(spark, location, _MODEL_KIND) as (folder, metadata), cached(
            train_df
        ):
            fit_jobs = (
                functools.partial(fit_horizon, index, f"{folder}/{horizon}")
                for index, horizon in enumerate(horizons if n_train else ())
            )
            concurrency = min(
                max_in_memory, _max_concurrent_fits(spark, n_train, n_tasks)
            )
            fitted = concurrently(spark, *fit_jobs, at_once=concurrency)
            ensembles = dict(zip(horizons, fitted))
            model = cls(spark, names, horizons, settings, n_train, ensembles, in_memory)
            metadata.update(model._record())
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Forest":
        """Load a saved model's metadata. The trees are loaded lazily."""
        folder, metadata = saved_record(spark, location, _MODEL_KIND)
        return cls(
            spark,
            tuple(metadata["feature_names"]),
            tuple(metadata["horizons"]),
            ForestSettings(**metadata["settings"]),
            metadata["n_train"],
            {
                int(h): Ensemble(f"{folder}/{h}", *stats)
                for h, stats in metadata["ensembles"].items()
            },
        )

    def save(self, location: str) -> "Forest":
        """Copy this model to `location`, overwriting any model there, and return the copy."""
        with saving(self.spark, location, _MODEL_KIND) as (folder, metadata):
            copy_jobs = (
                functools.partial(
                    copy_folder, self.spark, ensemble.folder, f"{folder}/{horizon}"
                )
                for horizon, ensemble in self.ensembles.items()
            )
            concurrently(self.spark, *copy_jobs, at_once=_HORIZON_BATCH_SIZE)
            metadata.update(self._record())
        return self.load(self.spark, location)

    def with_ensembles(self, ensembles: Mapping[int, Ensemble]) -> "Forest":
        """Return a copy with some horizons replaced by `ensembles` trained on the same data."""
        return replace(self, ensembles={**self.ensembles, **ensembles}, _in_memory={})

    def trees(self, horizon: int) -> Trees:
        """Return the MLlib model for one horizon, loading it if it is not in memory."""
        if horizon in self._in_memory:
            return self._in_memory[horizon]
        return Trees.load(self.ensembles[horizon].folder)

    def train_means(self) -> DataFrame:
        """Return the training row count (`n_train`) and mean label (`baseline`) per horizon."""
        rows = [
            (h, self.n_train, ensemble.label_mean)
            for h, ensemble in self.ensembles.items()
        ]
        return self.spark.createDataFrame(
            rows, "horizon int, n_train bigint, baseline double"
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and `horizon` with `predicted`, plus `actual` if labelled.

        Columns other than `features` and `labels` are passed through. No shuffle is required.
        """
        passthrough_cols = [
            name for name in examples.columns if name not in ("features", "labels")
        ]
        actual = ["labels[place] AS actual"] if "labels" in examples.columns else []
        return self._score(
            examples, [*passthrough_cols, "horizon", *actual, "predicted"]
        )

    def explain(self, examples: DataFrame) -> DataFrame:
        """Return one row per distinct example, horizon and feature, with its `contribution`.

        Along a tree's decision path, the change in mean label at each split is attributed to the
        split feature. The contributions sum to `predicted` minus `base_value`, the mean of the
        root node predictions.
        """
        passthrough_cols = [
            name for name in examples.columns if name not in ("features", "labels")
        ]
        # Examples are small but expensive to explain, so data size is a poor guide to parallelism.
        distinct_df = examples.drop("labels").distinct()
        distinct_df = distinct_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        indexed_df = truncate_lineage(
            distinct_df.withColumn("_example", F.monotonically_increasing_id())
        )
        forecast_cols = ["_example", "horizon", "predicted"]
        scored_df = self._score(indexed_df, [*forecast_cols, "leaves"])
        contributions = read_leaf_contributions(
            self.spark, [ensemble.folder for ensemble in self.ensembles.values()]
        )
        base_expr, *feature_exprs = (
            f"sum(if(axis = {feature_idx}, move, 0)) / {self.settings.n_trees}"
            for feature_idx in (BASE_AXIS, *range(len(self.feature_names)))
        )
        return (
            scored_df.selectExpr(*forecast_cols, "posexplode(leaves) AS (tree, leaf)")
            .join(contributions, ["horizon", "tree", "leaf"])
            .selectExpr(*forecast_cols, "inline(moves)")
            .groupBy(*forecast_cols)
            .agg(
                F.expr(f"{base_expr} AS base_value"),
                F.expr(f"array({', '.join(feature_exprs)}) AS shares"),
            )
            .join(indexed_df.hint("shuffle_hash"), "_example")
            .selectExpr("*", "posexplode(shares) AS (axis, contribution)")
            .selectExpr(
                *passthrough_cols,
                "horizon",
                f"{array_sql(self.feature_names)}[axis] AS feature_name",
                "features[axis] AS feature_value",
                "contribution",
                "base_value",
                "predicted",
            )
        )

    def _record(self) -> dict:
        return {
            "feature_names": self.feature_names,
            "horizons": self.horizons,
            "settings": asdict(self.settings),
            "n_train": self.n_train,
            "ensembles": {
                h: astuple(ensemble)[1:] for h, ensemble in self.ensembles.items()
            },
        }

    def _score(self, examples: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Score all horizons, in batches if the models exceed the node budget.

        When batching, each batch's predictions are staged so that its models can be released.
        """
        max_nodes = max(
            (ensemble.n_nodes for ensemble in self.ensembles.values()), default=1
        )
        batches = list(
            itertools.batched(self.ensembles, max(NODES_AT_ONCE // max_nodes, 1))
        )
        if len(batches) > 1:
            scored_dfs = (
                self._apply(self._read(batch), examples, columns) for batch in batches
            )
            return union_by_name(stage(df, "predictions") for df in scored_dfs)
        self._in_memory.update(self._read(list(self.ensembles)))
        return self._apply(self._in_memory, examples, columns)

    def _read(self, horizons: Sequence[int]) -> dict[int, Trees]:
        load_jobs = (functools.partial(self.trees, horizon) for horizon in horizons)
        return dict(
            zip(
                horizons,
                concurrently(self.spark, *load_jobs, at_once=_HORIZON_BATCH_SIZE),
            )
        )

    def _apply(
        self, models: Mapping[int, Trees], examples: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        df = examples.select("*", _feature_vector(len(self.feature_names)))
        for horizon, trees in models.items():
            leaf_col = f"_leaves_{horizon}" if "leaves" in columns else ""
            trees = trees.setPredictionCol(f"_predicted_{horizon}").setLeafCol(leaf_col)
            df = trees.transform(df)
        per_model_arrays = {
            "horizon": _int_array(models),
            "place": _int_array(map(self.horizons.index, models)),
        }
        if "leaves" in columns:
            leaf_indices = (vector_to_array(f"_leaves_{horizon}") for horizon in models)
            df = df.withColumn("_leaves", _unfused_array(leaf_indices, "array<int>"))
            per_model_arrays["leaves"] = F.col("_leaves")
        predictions = _unfused_array(
            (F.col(f"_predicted_{horizon}") for horizon in models), "double"
        )
        return (
            df.withColumn("_values", predictions)
            .select("*", F.posexplode_outer("_values").alias("_model", "predicted"))
            .where("_model IS NOT NULL")
            .withColumns(
                {
                    name: F.get(array, "_model")
                    for name, array in per_model_arrays.items()
                }
            )
            .selectExpr(*columns)
        )
