"""Anomaly detection for subscriber lines: model normal behaviour and rank the outliers."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    get,
    greatest,
    lit,
    log1p,
    sqrt,
)

from linepulse.functions.records import is_short_stop, is_stop
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import with_global_row_number
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.scratch import materialize

_VOLUME_FEATURES = ["sessions", "mean_seconds", "bytes_down", "bytes_up"]
_RATIO_FEATURES = ["short_share", "fault_share"]
BEHAVIOUR_FEATURES = [*_VOLUME_FEATURES, *_RATIO_FEATURES]

# Termination causes (RFC 2866) that indicate a line or equipment fault rather than a user action or timeout.
FAULT_CAUSES = ["Lost-Carrier", "Lost-Service", "Port-Error", "NAS-Error", "NAS-Reboot"]
# 99th percentile of the Mahalanobis distance for six normally distributed features.
_MAX_NORMAL_DISTANCE = 4.1
# Regularization added to every variance to avoid division by zero when a feature is constant across normal lines.
_MIN_VARIANCE = 1e-3


def build_behaviour_features(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute session count, mean duration, traffic totals, and short-session and fault ratios per subscriber line."""

    def max_counter(col_name: str) -> Column:
        return greatest(F.max(col_name), lit(0)).cast("double").alias(col_name)

    sessions = (
        records.filter(all_not_null("session_id") & (col("phone") != ""))
        .groupBy("phone", "session_id")
        .agg(
            *map(max_counter, ["duration", "bytes_down", "bytes_up"]),
            bool_or(is_short_stop(settings.short_stop_seconds)).alias("short"),
            bool_or(is_stop() & col("termination_cause").isin(FAULT_CAUSES)).alias(
                "fault"
            ),
        )
    )
    return sessions.groupBy("phone").agg(
        count("*").alias("sessions"),
        avg("duration").alias("mean_seconds"),
        F.sum("bytes_down").alias("bytes_down"),
        F.sum("bytes_up").alias("bytes_up"),
        (count_if("short") / count("*")).alias("short_share"),
        (count_if("fault") / count("*")).alias("fault_share"),
    )


@dataclass(frozen=True)
class GaussianAnomalyModel:
    """Multivariate Gaussian that captures feature correlations: high upload is anomalous only with low download."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame) -> GaussianAnomalyModel:
        """Fit an initial model, then refit without its outliers so they cannot bias the fit and mask anomalies."""
        initial_model = cls._estimate(features)
        return cls._estimate(
            initial_model.score(features).filter(col("score") <= _MAX_NORMAL_DISTANCE)
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``score`` (Mahalanobis distance from the mean) and ``main_trait`` (the top contributing feature)."""
        centred = [col("_point")[i] - mean for i, mean in enumerate(self.mean.tolist())]
        whitened = [
            sum(map(operator.mul, centred, row)) for row in self.whitening.tolist()
        ]
        squares = col("_squares")
        return (
            features.withColumn("_point", _feature_vector())
            .withColumn("_squares", array(*(component**2 for component in whitened)))
            .select(
                *features.columns,
                F.round(
                    sqrt(sum(squares[i] for i in range(len(BEHAVIOUR_FEATURES)))), 6
                ).alias("score"),
                get(
                    lit(BEHAVIOUR_FEATURES),
                    array_position(squares, array_max(squares)) - 1,
                ).alias("main_trait"),
            )
        )

    @classmethod
    def _estimate(cls, features: DataFrame) -> GaussianAnomalyModel:
        num_features = len(BEHAVIOUR_FEATURES)
        feature_cols = [col("point")[i] for i in range(num_features)]
        moment_exprs = [
            *map(avg, feature_cols),
            *(
                covar_pop(a, b)
                for a, b in combinations_with_replacement(feature_cols, 2)
            ),
        ]
        [row] = (
            features.select(_feature_vector().alias("point"))
            .agg(*moment_exprs)
            .collect()
        )
        moments = np.nan_to_num(np.array(row, dtype=float))
        covariance = np.zeros((num_features, num_features))
        covariance[np.triu_indices(num_features)] = moments[num_features:]
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        return cls(
            moments[:num_features],
            eigenvectors / np.sqrt(eigenvalues + _MIN_VARIANCE) @ eigenvectors.T,
        )


def rank_anomalous_lines(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all subscriber lines, returning their features and anomaly score. ``place`` 1 is the most anomalous."""
    features = materialize(build_behaviour_features(records, settings), "traits")
    scored_df = GaussianAnomalyModel.fit(features).score(features)
    return with_global_row_number(
        scored_df.withColumn("_usual", -col("score")), ["_usual", "phone"], "place"
    ).drop("_usual")


def _feature_vector() -> Column:
    """Transform features to be roughly normal. Ratios from few sessions are noisy, so they are shrunk toward zero."""
    shrinkage_factor = col("sessions") / (col("sessions") + 2)
    return array(
        *map(log1p, _VOLUME_FEATURES),
        *(col(name) * shrinkage_factor for name in _RATIO_FEATURES),
    )
