"""Machine learning queries. Predictive models hold out the last day of history from training and score it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linepulse.functions.clock import DAY_MILLIS
from linepulse.learning import behaviour, rhythms
from linepulse.learning.faults import FaultModel, build_fault_features
from linepulse.operators.baselines import get_element_rates
from linepulse.operators.tickets import label_faults
from linepulse.schemas import ELEMENT_INTERVAL_KEYS
from linepulse.sources.scratch import materialize, create_scratch_folder
from linepulse.sources.tables import read_table


def _get_last_day_start(statistics: DataFrame) -> Column:
    [(cutoff_millis,)] = statistics.agg(F.max("time_millis") - DAY_MILLIS).collect()
    return lit(cutoff_millis)


def fault_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a model on fault ticket labels, save it, and score every element and interval of the last day."""
    statistics, tickets = (
        read_table(spark, data_dir, name) for name in ("stats_history", "fault_tickets")
    )
    examples = materialize(
        label_faults(build_fault_features(statistics), tickets), "cases"
    )
    is_holdout = col("time_millis") > _get_last_day_start(statistics)
    model = FaultModel.train(examples.filter(~is_holdout))
    model.save(
        spark, model_path or (create_scratch_folder(spark, "faults") / "model").path
    )
    return model.score(examples.filter(is_holdout)).select(
        *ELEMENT_INTERVAL_KEYS, "faulty", "score"
    )


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's actual rates with day-ahead forecasts based on each element's daily seasonality."""
    statistics = read_table(spark, data_dir, "stats_history")
    return rhythms.forecast_rates(
        get_element_rates(statistics), _get_last_day_start(statistics)
    )


def element_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster access nodes by daily rate profile, so that similar nodes can share thresholds."""
    return rhythms.cluster_profiles(
        rhythms.build_daily_profiles(
            get_element_rates(read_table(spark, data_dir, "stats_history"))
        )
    )


def unusual_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subscriber lines by how anomalous their sessions, traffic volumes and termination causes are."""
    return behaviour.rank_anomalous_lines(read_table(spark, data_dir, "cdr_records"))
