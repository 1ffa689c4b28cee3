"""A single MLlib random forest regressor for all ledgers, with persistence to shared storage."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.features import FEATURES, LABEL
from spendlens.sources.storage import Folder, create_small_dataframe
from spendlens.vocabulary import LEDGER_MONTH

NUM_TREES = 100
SEED = 42

# Default tree depths. On pooled data, each level beyond POOLED_MAX_DEPTH nearly doubles the training cost.
# SINGLE_LEDGER_MAX_DEPTH is the maximum that MLlib supports.
POOLED_MAX_DEPTH = 10
SINGLE_LEDGER_MAX_DEPTH = 30

MAX_BINS = 128

# Months in roughly the top _OVERSIZED_BINS bins are oversized. The cutoff comes from a log2 histogram of spend.
_OVERSIZED_BINS = 4
_SCALE_BUCKETS_PER_DOUBLING = 16

# Every partition shuffles split statistics for all trees, so the partition count scales with sqrt(row count).
_ROOT_ROWS_PER_PARTITION = 25

# Above _MAX_MIXED_ROWS, range-partition by spend into at least _MIN_BANDS bands of at most _MAX_BAND_ROWS rows.
_MAX_MIXED_ROWS = 40_000
_MIN_BANDS = 12
_MAX_BAND_ROWS = 250_000

_VECTOR_COLUMN = "feature_vector"


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest and its input features. ``state`` records whether it was trained or loaded.

    MLlib bins features by quantile, so a ledger 1,000 times the typical size shares the top bin with
    ordinary large ones. For months whose spend exceeds ``usual_size``, labels are therefore scaled down in
    proportion for training and predictions scaled back up, so extreme ledgers do not skew other forecasts.
    """

    name = "Random Forest"

    trees: RandomForestRegressionModel
    features: Sequence[str]
    train_rows: int
    label_range: Sequence[float]
    usual_size: float
    state: str = "trained"

    @cached_property
    def grown_trees(self) -> int:
        """The number of non-empty trees. MLlib samples each row independently, so a bootstrap sample can be empty."""
        return sum(
            tree.rootNode().impurityStats().count() > 0
            for tree in self.trees._java_obj.trees()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction``, clipped to the training label range; null if any feature is null."""
        values = _feature_array(self.features)
        filled = F.transform(values, lambda value: F.coalesce(value, F.lit(0.0)))
        scored = self.trees.transform(
            df.withColumn(_VECTOR_COLUMN, array_to_vector(filled))
        )
        # Correct for empty trees, which contribute 0 to MLlib's average over all trees.
        rescaled = (
            F.col("prediction")
            * (NUM_TREES / self.grown_trees)
            * _oversize_factor(self.usual_size)
        )
        min_label, max_label = map(F.lit, self.label_range)
        prediction = F.when(
            F.forall(values, F.isnotnull),
            F.least(F.greatest(rescaled, min_label), max_label),
        )
        return scored.withColumn("prediction", prediction).drop(_VECTOR_COLUMN)

    def importances(self) -> dict[str, float]:
        """Return each feature's importance (its share of the variance reduction), rounded to 4 decimals."""
        scores = self.trees.featureImportances.toArray().tolist()
        return {
            feature: round(score, 4) for feature, score in zip(self.features, scores)
        }


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    max_depth: int | None = None,
    max_bins: int = MAX_BINS,
) -> ForestModel:
    """Fit a forest on next month's spending, considering all features at every split. Scans ``train`` twice.

    ``max_depth`` defaults to ``POOLED_MAX_DEPTH``, or ``SINGLE_LEDGER_MAX_DEPTH`` if there is only one ledger.
    MLlib draws bootstrap samples per partition, so rows are partitioned and sorted using only their keys,
    spend and count. This makes training deterministic regardless of the input's physical layout.
    """
    label = F.col(LABEL).cast("double")
    bucket_counts, label_range, usual_size, is_pooled = _profile_training_data(train)
    if max_depth is None:
        max_depth = POOLED_MAX_DEPTH if is_pooled else SINGLE_LEDGER_MAX_DEPTH
    examples = (
        _partition_training_data(train, bucket_counts)
        .select(
            array_to_vector(_feature_array(features)).alias(_VECTOR_COLUMN),
            (label / _oversize_factor(usual_size)).alias(LABEL),
        )
        .persist()
    )
    estimator = RandomForestRegressor(
        featuresCol=_VECTOR_COLUMN,
        labelCol=LABEL,
        numTrees=NUM_TREES,
        seed=SEED,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        maxBins=max_bins,
    )
    try:
        return ForestModel(
            estimator.fit(examples),
            features,
            sum(bucket_counts.values()),
            label_range,
            usual_size,
        )
    finally:
        examples.unpersist()


class ModelStore:
    """Versioned storage for the forest model. A new version becomes current only once it is fully written."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        """Return whether a saved model exists."""
        return self._saved() is not None

    def save(self, model: ForestModel) -> None:
        """Save ``model`` as the current version."""
        version = self.folder.next_version("forest")
        model.trees.save((version / "trees").path)
        metadata = [
            (
                list(model.features),
                model.train_rows,
                list(model.label_range),
                model.usual_size,
            )
        ]
        schema = "features array<string>, train_rows bigint, label_range array<double>, usual_size double"
        create_small_dataframe(self.folder.spark, metadata, schema).write.parquet(
            (version / "facts").path
        )

    def load(self, features: Sequence[str] = FEATURES) -> ForestModel:
        """Load the current model. Raises ``ValueError`` if it was trained on a different feature list."""
        version = self._saved()
        if version is None:
            raise FileNotFoundError(f"no model is saved in {self.folder.path}")
        metadata = self.folder.spark.read.parquet((version / "facts").path).first()
        if "usual_size" not in metadata:
            raise ValueError(
                "the saved model was fitted on rounded features; retrain it"
            )
        if metadata.features != list(features):
            raise ValueError(
                f"the saved model has other features, {metadata.features}; retrain it"
            )
        trees = RandomForestRegressionModel.load((version / "trees").path)
        return ForestModel(
            trees,
            features,
            metadata.train_rows,
            metadata.label_range,
            metadata.usual_size,
            "loaded",
        )

    def load_or_train(
        self,
        train: DataFrame,
        retrain: bool = False,
        features: Sequence[str] = FEATURES,
        max_depth: int | None = None,
    ) -> ForestModel:
        """Load the saved model regardless of age, or fit and save one if none exists or ``retrain`` is set."""
        if self.exists() and not retrain:
            return self.load(features)
        model = fit_forest(train, features, max_depth)
        self.save(model)
        return model

    def _saved(self) -> Folder | None:
        return self.folder.current_version("forest", marker="facts/_SUCCESS")


def _feature_array(features: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("double") for name in features])


def _spend_scale() -> Column:
    return F.greatest(F.abs("rolling_3m_spend").cast("double"), F.lit(1.0))


def _scale_bucket() -> Column:
    return F.ceil(F.log2(_spend_scale()) * _SCALE_BUCKETS_PER_DOUBLING)


def _oversize_factor(usual_size: float) -> Column:
    return F.greatest(_spend_scale() / usual_size, F.lit(1.0))


def _partition_training_data(
    train: DataFrame, bucket_counts: Mapping[int, int]
) -> DataFrame:
    """Repartition and sort the training data, given the row count of each spend bucket.

    A hash partition populates most bins of every tree node, so it shuffles as many statistics as the full
    dataset would. A band of months with similar spend reaches few nodes, and the zeros for the rest compress well.
    """
    row_count = sum(bucket_counts.values())
    key_hash = F.xxhash64(*LEDGER_MONTH)
    if row_count <= _MAX_MIXED_ROWS:
        num_partitions = math.ceil(math.sqrt(row_count) / _ROOT_ROWS_PER_PARTITION)
        return train.repartition(num_partitions, key_hash).sortWithinPartitions(
            *LEDGER_MONTH
        )
    num_bands = max(_MIN_BANDS, math.ceil(row_count / _MAX_BAND_ROWS))
    counts = [bucket_counts.get(bucket, 0) for bucket in range(max(bucket_counts) + 1)]
    bucket_offset, bucket_size = (
        F.get(F.lit(values), _scale_bucket().cast("int"))
        for values in ([0, *accumulate(counts)], counts)
    )
    # Distribute the rows of each bucket by key hash to avoid skew when many rows share a bucket.
    band_id = F.floor(
        (bucket_offset + F.pmod(key_hash, bucket_size)) * num_bands / row_count
    ).cast("int")
    return train.repartitionById(num_bands, band_id).sortWithinPartitions(
        _spend_scale(), *LEDGER_MONTH
    )


def _profile_training_data(
    train: DataFrame,
) -> tuple[dict[int, int], list[float], float, bool]:
    """Return the row count per spend bucket, label range, oversize cutoff and whether there are multiple ledgers."""
    min_max_aggs = [
        agg(column)
        for column in (F.col(LABEL).cast("double"), "ledger_id")
        for agg in (F.min, F.max)
    ]
    histogram = sorted(
        train.groupBy(_scale_bucket()).agg(F.count("*"), *min_max_aggs).collect()
    )
    if not histogram:
        raise ValueError(
            "no train rows: a ledger needs four complete months to give one"
        )
    buckets, counts, min_labels, max_labels, min_ledger_ids, max_ledger_ids = zip(
        *histogram
    )
    cutoff_rank = sum(counts) * (1 - _OVERSIZED_BINS / MAX_BINS)
    cutoff_bucket = next(
        bucket
        for bucket, cumulative in zip(buckets, accumulate(counts))
        if cumulative >= cutoff_rank
    )
    is_pooled = min(min_ledger_ids) != max(max_ledger_ids)
    return (
        dict(zip(buckets, counts)),
        [min(min_labels), max(max_labels)],
        2 ** (cutoff_bucket / _SCALE_BUCKETS_PER_DOUBLING),
        is_pooled,
    )
