"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from linepulse import schemas
from linepulse.learning import behaviour, rhythms
from linepulse.learning.faults import FaultModel, build_fault_features
from linepulse.operators.baselines import get_element_rates
from linepulse.plans import models
from linepulse.plans.shared_sql import RATES
from linepulse.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows, sql_rows
from tests.rows import make_dataframe, millis_at, make_record

SPLIT_CUTOFF_SQL = "(SELECT max(time_millis) - 86400000 FROM stats_history)"


def test_fault_classifier_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    result_df = models.fault_classifier(
        spark, sample_dir, model_path=str(tmp_path / "model")
    )
    scored_pdf = result_df.toPandas()
    faulty_count = scored_pdf.faulty.sum()
    healthy_count = (~scored_pdf.faulty).sum()
    roc_auc = (
        scored_pdf.score.rank()[scored_pdf.faulty].mean() - (faulty_count + 1) / 2
    ) / healthy_count
    assert min(faulty_count, healthy_count) >= 50 and roc_auc >= 0.8

    features_df = build_fault_features(read_table(spark, sample_dir, "stats_history"))
    holdout_df = features_df.where(
        col("time_millis") >= int(scored_pdf.time_millis.min())
    )
    rescored_df = FaultModel.load(spark, str(tmp_path / "model")).score(holdout_df)
    assert_rows(
        rescored_df.select(*schemas.ELEMENT_INTERVAL_KEYS, "score"),
        result_df.drop("faulty").collect(),
    )


def test_fault_classifier_assigns_label_and_probability_to_all_edge_cases(
    spark, awkward_dir
):
    expected_sql = f"""
        SELECT DISTINCT time_millis, bras, dslam, EXISTS (
            SELECT 1 FROM fault_tickets t WHERE t.bras = s.bras AND t.dslam = s.dslam
                AND time_millis * 1000 BETWEEN epoch_us(opened_at) AND epoch_us(closed_at)
        ) AS faulty, true AS score
        FROM stats_history s WHERE time_millis > {SPLIT_CUTOFF_SQL}
    """
    result_df = models.fault_classifier(spark, awkward_dir)
    assert_matches_sql(
        result_df.withColumn("score", col("score").between(0, 1)),
        expected_sql,
        awkward_dir,
    )


def test_features_do_not_leak_future_data(spark, awkward_dir):
    statistics_df = read_table(spark, awkward_dir, "stats_history")
    up_to_cutoff = col("time_millis") <= millis_at(86_400)
    assert_rows(
        build_fault_features(statistics_df).where(up_to_cutoff),
        build_fault_features(statistics_df.where(up_to_cutoff)).collect(),
    )


@pytest.mark.parametrize("label", [False, True])
def test_single_class_training_produces_constant_score(spark, awkward_dir, label):
    training_df = build_fault_features(
        read_table(spark, awkward_dir, "stats_history")
    ).withColumn("faulty", lit(label))
    assert (
        FaultModel.train(training_df)
        .score(training_df)
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_forecast_has_lower_mae_than_mean_baseline(spark, sample_dir):
    rates_pdf = (
        models.rate_forecast(spark, sample_dir).toPandas().dropna(subset="flat_rate")
    )
    assert (rates_pdf.forecast_rate - rates_pdf.cdr_rate).abs().mean() <= 0.85 * (
        rates_pdf.flat_rate - rates_pdf.cdr_rate
    ).abs().mean()


def test_forecast_covers_all_edge_case_rates(spark, awkward_dir):
    expected_sql = f"""
        SELECT *, avg(cdr_rate) FILTER (time_millis <= {SPLIT_CUTOFF_SQL}) OVER (PARTITION BY bras, dslam) AS flat_rate,
            true AS forecast_rate
        FROM ({RATES}) QUALIFY time_millis > {SPLIT_CUTOFF_SQL}
    """
    is_valid_forecast = col("forecast_rate").between(0, 1e9)
    result_df = models.rate_forecast(spark, awkward_dir).withColumn(
        "forecast_rate", is_valid_forecast
    )
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_rates_after_cutoff_do_not_affect_forecast(spark, awkward_dir):
    rates_df = get_element_rates(read_table(spark, awkward_dir, "stats_history"))
    cutoff = lit(millis_at(3 * 86_400))
    modified_df = rates_df.withColumn(
        "cdr_rate", when(col("time_millis") > cutoff, 77.0).otherwise(col("cdr_rate"))
    )
    expected_df, actual_df = (
        rhythms.forecast_rates(df, cutoff).drop("cdr_rate")
        for df in (rates_df, modified_df)
    )
    assert_rows(actual_df, expected_df.collect())


def test_clusters_explain_most_profile_variance(spark, sample_dir):
    profiles_pdf = models.element_profile_clusters(spark, sample_dir).toPandas()
    shares_pdf = profiles_pdf[rhythms.DAY_PARTS]
    within_cluster_sse = (
        (
            (shares_pdf - shares_pdf.groupby(profiles_pdf.cluster_no).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.4 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_assigns_profile_and_cluster_to_all_edge_case_elements(spark, awkward_dir):
    parts = rhythms.DAY_PARTS
    day_part_sql = "hour(make_timestamp((time_millis - 1) * 1000)) // 6"
    mean_exprs = [
        f"coalesce(avg(cdr_rate) FILTER ({day_part_sql} = {i}), 0) AS {part}"
        for i, part in enumerate(parts)
    ]
    expected_sql = f"""
        SELECT bras, dslam, {", ".join(f"{part} / total AS {part}" for part in parts)}, true AS cluster_no
        FROM (SELECT bras, dslam, {", ".join(mean_exprs)}, {" + ".join(parts)} AS total FROM ({RATES}) GROUP BY bras, dslam)
        WHERE total > 0
    """
    result_df = models.element_profile_clusters(spark, awkward_dir)
    assert_matches_sql(
        result_df.withColumn("cluster_no", col("cluster_no").between(0, 3)),
        expected_sql,
        awkward_dir,
    )


def test_injected_anomalies_rank_highest(spark):
    rng = random.Random(12)

    def generate_sessions(phone, count, **overrides):
        for index in range(count):
            duration = int(rng.lognormvariate(8, 0.5))
            bytes_down = int(duration * rng.lognormvariate(9, 0.5))
            defaults = {
                "duration": duration,
                "bytes_down": bytes_down,
                "bytes_up": int(bytes_down * rng.uniform(0.05, 0.15)),
            }
            yield make_record(
                0,
                phone=phone,
                session_id=f"{phone}-{index}",
                state="C",
                **(defaults | overrides),
            )

    records = [
        row
        for i in range(500)
        for row in generate_sessions(f"p{i}", rng.randrange(2, 8))
    ]
    records += generate_sessions("uploader", 4, bytes_down=10**7, bytes_up=10**8)
    records += generate_sessions("bad copper", 5, termination_cause="Lost-Carrier")
    records += generate_sessions("flapping", 60, duration=2)
    top_rows = (
        behaviour.rank_anomalous_lines(
            make_dataframe(spark, schemas.RECORDS_SCHEMA, records)
        )
        .where("place <= 3")
        .collect()
    )
    trait_by_phone = {row.phone: row.main_trait for row in top_rows}
    assert trait_by_phone.keys() == {"uploader", "bad copper", "flapping"}
    assert (trait_by_phone["uploader"], trait_by_phone["bad copper"]) == (
        "bytes_up",
        "fault_share",
    )


def test_confirmed_faulty_and_abused_lines_rank_above_healthy_lines(spark, sample_dir):
    reports_pdf = pd.read_parquet(f"{sample_dir}/line_reports.parquet")
    inspected_pdf = reports_pdf.merge(
        models.unusual_subscribers(spark, sample_dir).toPandas(), on="phone"
    )
    scores_by_finding = {
        finding: group.score.to_numpy()
        for finding, group in inspected_pdf.groupby(inspected_pdf.finding.str.lower())
    }
    for finding, min_auc in (("faulty", 0.85), ("abused", 0.7)):
        assert (
            scores_by_finding[finding][:, None] > scores_by_finding["nothing_found"]
        ).mean() >= min_auc


def test_ranks_all_edge_case_subscribers(spark, awkward_dir):
    ranked_pdf = (
        models.unusual_subscribers(spark, awkward_dir).toPandas().sort_values("place")
    )
    phone_rows = sql_rows(
        "SELECT DISTINCT phone FROM cdr_records WHERE phone <> '' AND session_id IS NOT NULL",
        awkward_dir,
    )
    assert sorted(ranked_pdf.phone) == sorted(phone for (phone,) in phone_rows)
    assert ranked_pdf.place.to_list() == list(range(1, len(phone_rows) + 1))
    assert (
        np.isfinite(ranked_pdf.score).all() and ranked_pdf.score.is_monotonic_decreasing
    )
