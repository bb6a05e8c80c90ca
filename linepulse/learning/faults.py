"""Fault prediction from interval statistics, trained on labels from fault tickets."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lag, least, lit, log1p

from linepulse.operators.baselines import aggregate_per_interval
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings

_BASE_FEATURES = [
    "fall",
    "rise",
    "missing_starts",
    "short_stops",
    "below_usual",
    "above_usual",
]
FEATURES = [
    *_BASE_FEATURES,
    *(f"recent_{name}" for name in _BASE_FEATURES),
    "volume",
    "after_silence",
]
_INTERCEPT = "intercept"
_RECENT_INTERVALS = 4
_BASELINE_INTERVALS = 30


def build_fault_features(
    stats_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one row of ``FEATURES`` per element and interval, without using data from later intervals.

    Missing metrics default to their healthy values.
    """
    interval_millis = settings.interval_millis
    element_window = Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    extremes_df = aggregate_per_interval(
        stats_df,
        rate=(F.max, "cdr_rate"),
        least_change=(F.min, "cdr_rate_change"),
        greatest_change=(F.max, "cdr_rate_change"),
        starts=(F.min, "start_ratio"),
        short_stops=(F.max, "short_stop_ratio"),
    )
    features_df = extremes_df.select(
        *ELEMENT_INTERVAL_KEYS,
        log1p(_clamp(col("rate"), 1e9) * settings.interval_seconds).alias("volume"),
        _clamp(-col("least_change")).alias("fall"),
        _clamp(col("greatest_change"), 5.0).alias("rise"),
        _clamp(1 - col("starts")).alias("missing_starts"),
        _clamp(col("short_stops")).alias("short_stops"),
    )
    deviation = col("volume") - avg("volume").over(
        element_window.rangeBetween(-_BASELINE_INTERVALS * interval_millis, -1)
    )
    gap_millis = col("time_millis") - lag("time_millis").over(element_window)
    recent_window = element_window.rangeBetween(
        -_RECENT_INTERVALS * interval_millis, Window.currentRow
    )
    return features_df.withColumns(
        {
            "below_usual": _clamp(-deviation, 5.0),
            "above_usual": _clamp(deviation, 5.0),
            "after_silence": _clamp(
                gap_millis.between(
                    2 * interval_millis, _BASELINE_INTERVALS * interval_millis
                ).cast("double")
            ),
        }
    ).withColumns(
        {f"recent_{name}": avg(name).over(recent_window) for name in _BASE_FEATURES}
    )


@dataclass(frozen=True)
class FaultModel:
    """Logistic regression model with one weight for each of the ``FEATURES``, plus an intercept.

    Scoring uses plain column arithmetic, so it needs no ML vectors and stays within whole-stage codegen.
    """

    weights: Mapping[str, float]

    @classmethod
    def train(cls, labeled_df: DataFrame) -> FaultModel:
        """Fit the model using ``faulty`` as the label. Empty input produces a model that always scores 0."""
        if labeled_df.isEmpty():
            return cls({_INTERCEPT: -math.inf})
        training_df = labeled_df.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("faulty").cast("double"),
        )
        estimator = LogisticRegression(
            labelCol="faulty", family="binomial", regParam=1e-3, maxIter=20, tol=1e-4
        )
        model = estimator.fit(training_df)
        weights = dict(
            zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(weights | {_INTERCEPT: model.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultModel:
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new single-row Parquet table so that scoring can run without retraining."""
        weight_columns = (
            lit(weight).alias(name) for name, weight in self.weights.items()
        )
        spark.range(1, numPartitions=1).select(*weight_columns).write.parquet(path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted fault probability."""
        terms = (
            col(name) * weight
            for name, weight in self.weights.items()
            if name != _INTERCEPT
        )
        return features_df.withColumn(
            "score", 1 / (1 + exp(-sum(terms, lit(self.weights[_INTERCEPT]))))
        )


def _clamp(value: Column, upper_bound: float = 1.0) -> Column:
    """Clamp a value to ``[0, upper_bound]``, treating null as 0."""
    return least(greatest(value, lit(0.0)), lit(upper_bound))
