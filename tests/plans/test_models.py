"""Evaluate models against simple baselines on a holdout period and validate their labels against reference SQL."""

import numpy as np
import pandas as pd
import pytest

from tapledger.plain_sql import plain_sql
from tapledger.plans.models.churn import predict_churn
from tapledger.plans.models.clicks import predict_click_conversion
from tapledger.plans.models.segments import segment_devices
from tapledger.plans.models.spending import predict_device_revenue, predict_payer
from tests.support.awkward import make_edge_case_data
from tests.support.compare import assert_tables_equal, run_sql, to_tuples
from tests.support.data import START, time_at

LOGS_SQL = f"""
    WITH logs AS ({plain_sql("device_log_rows")}),
    lives AS (
        SELECT device_key, r.log_kind, r.amount, (epoch(r.ts) - epoch(a.ts)) / 86400 AS days_in,
            (epoch((SELECT max(launch_time) FROM launch_log)) - epoch(a.ts)) / 86400 AS age
        FROM ({plain_sql("logged_activations")}) AS a JOIN logs AS r USING (device_key)
    )
"""

PAYER_FACTS_SQL = f"""{LOGS_SQL}
    SELECT device_key, CASE WHEN age > 28 THEN 'train' WHEN age > 14 THEN 'test' ELSE 'open' END AS split,
        IF(age > 14, count(*) FILTER (amount > 0 AND days_in > 1 AND days_in <= 14) > 0, NULL)::INT AS paid,
        count(*) FILTER (log_kind = 'launch' AND days_in <= 1) AS baseline
    FROM lives GROUP BY device_key, age
"""

REVENUE_FACTS_SQL = f"""{LOGS_SQL}
    SELECT device_key, CASE WHEN age > 37 THEN 'train' WHEN age > 30 THEN 'test' ELSE 'open' END AS split,
        IF(age > 30, coalesce(sum(amount) FILTER (amount > 0 AND days_in > 7 AND days_in <= 30), 0), NULL)
            ::DECIMAL(18, 2) AS later_revenue
    FROM lives GROUP BY device_key, age
"""

CHURN_FACTS_SQL = f"""{LOGS_SQL}, launches AS (
        SELECT *, max(ts) OVER () - INTERVAL 168 HOURS AS cutoff FROM logs WHERE log_kind = 'launch'
    )
    SELECT device_key, max(ts) FILTER (ts <= cutoff) AS last_launch_time, (max(ts) <= cutoff)::INT AS churned,
        -epoch(last_launch_time) AS baseline
    FROM launches GROUP BY device_key, cutoff HAVING last_launch_time > cutoff - INTERVAL 336 HOURS
"""

CLICK_FACTS_SQL = f"""
    WITH requests AS ({plain_sql("past_activations")}), candidates AS ({plain_sql("click_candidates")}),
    clicks AS (
        SELECT *, (epoch((SELECT max(active_time) FROM active_log)) - epoch(click_ts)) / 86400 AS age,
            ((os, click_id) IN (SELECT (os, click_id) FROM ({plain_sql("winning_clicks")})))::INT AS wins
        FROM ({plain_sql("all_clicks")})
    )
    SELECT os, click_id, CASE WHEN age > 14 THEN 'train' WHEN age > 7 THEN 'test' ELSE 'open' END AS split,
        IF(age > 7, wins, NULL) AS won,
        coalesce(avg(wins) FILTER (age > 14) OVER (PARTITION BY channel_id), 0) AS baseline
    FROM clicks
"""

RFM_FACTS_SQL = f"""{LOGS_SQL}
    SELECT device_key, (max(max(launch_day)) OVER () - max(launch_day))::INT AS idle_days,
        count(DISTINCT launch_day) AS launch_days, greatest(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM (SELECT *, IF(log_kind = 'launch', day, NULL) AS launch_day FROM logs)
    GROUP BY device_key HAVING launch_days > 0
"""

FACTS_SQL_BY_MODEL = {
    predict_payer: PAYER_FACTS_SQL,
    predict_device_revenue: REVENUE_FACTS_SQL,
    predict_churn: CHURN_FACTS_SQL,
    predict_click_conversion: CLICK_FACTS_SQL,
    segment_devices: RFM_FACTS_SQL,
}


def run_and_check_model(spark, model, data_dir) -> pd.DataFrame:
    """Return model output with any baseline, checking all but the last (prediction) column against reference SQL."""
    result = model(spark, str(data_dir)).toArrow()
    expected = run_sql(str(data_dir), FACTS_SQL_BY_MODEL[model])
    *fact_cols, prediction_col = result.column_names
    assert_tables_equal(result.select(fact_cols), expected.select(fact_cols))
    predictions = result.to_pandas().merge(expected.to_pandas(), on=fact_cols)
    assert (
        np.isfinite(predictions[prediction_col]).all()
        and (predictions[prediction_col] >= 0).all()
    )
    assert prediction_col != "score" or (predictions[prediction_col] <= 1).all()
    return predictions


def auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(float) > 0
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_payer_scores_beat_launch_count_baseline_and_are_calibrated(spark, samples):
    test = run_and_check_model(spark, predict_payer, samples / "sf0.1").query(
        "split == 'test'"
    )
    assert auc(test.paid, test.score) > auc(test.paid, test.baseline) + 0.05
    assert test.score.mean() == pytest.approx(test.paid.mean(), abs=0.03)


def test_revenue_predictions_match_training_total_and_rank_payers_higher(
    spark, samples
):
    predictions = run_and_check_model(spark, predict_device_revenue, samples / "sf0.1")
    train = predictions.query("split == 'train'")
    test = predictions.query("split == 'test'")
    assert train.predicted_revenue.sum() == pytest.approx(
        float(train.later_revenue.sum())
    )
    assert auc(test.later_revenue, test.predicted_revenue) > 0.8


def test_churn_scores_beat_idle_time_baseline(spark, samples):
    predictions = run_and_check_model(spark, predict_churn, samples / "sf0.1")
    assert auc(predictions.churned, predictions.score) > auc(
        predictions.churned, predictions.baseline
    )


def test_click_scores_beat_channel_conversion_rate_baseline(spark, samples):
    test = run_and_check_model(
        spark, predict_click_conversion, samples / "sf0.1"
    ).query("split == 'test'")
    assert auc(test.won, test.score) > auc(test.won, test.baseline)


def test_five_segments_explain_most_of_the_variance(spark, samples):
    devices = run_and_check_model(spark, segment_devices, samples / "sf0.1")
    rfm_cols = ["idle_days", "launch_days", "revenue"]
    features = np.log1p(devices[rfm_cols].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(devices.segment).transform("mean")
    assert set(devices.segment) == set(range(5))
    assert devices.groupby(rfm_cols).segment.nunique().max() == 1
    assert (residuals**2).to_numpy().mean() < 0.3


@pytest.mark.parametrize("model", FACTS_SQL_BY_MODEL)
def test_labels_match_sql_on_ties_and_boundaries(spark, awkward_dir, model):
    run_and_check_model(spark, model, awkward_dir)


@pytest.mark.parametrize("model", FACTS_SQL_BY_MODEL)
def test_models_return_predictions_with_insufficient_training_data(spark, data, model):
    data.click(START, None, None)
    data.log("active", "p", time_at(days=-8))
    data.log("launch", "p", time_at(days=-8))
    data.log("launch", "p", START)
    assert len(run_and_check_model(spark, model, data.write())) == 1


def test_churn_scores_do_not_leak_post_cutoff_data(spark, tmp_path):
    data = make_edge_case_data(tmp_path)
    original_scores = dict(
        to_tuples(predict_churn(spark, data.write()), "device_key", "score")
    )
    end_time = max(
        row["launch_time"]
        for row in data.rows["launch_log"]
        if row.get("oaid_md5") == "test-phone"
    )
    for i in range(30):
        data.log("launch", f"phone{i}", end_time)
    assert dict(
        to_tuples(predict_churn(spark, data.write()), "device_key", "score")
    ) == pytest.approx(original_scores)
