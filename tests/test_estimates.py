"""Tests for the error bounds of approximate metrics and for win model generalization."""

from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse import Tables
from tallyhouse.dashboard.win_model import (
    deal_win_model,
    deal_win_model_quality,
    evaluate_holdout,
)
from tallyhouse.functions.dates import get_week_ending
from tallyhouse.plans import dashboard, staging
from tallyhouse.session import materialize_observed
from tests.helpers import append_raw_rows, landed, rows


def test_approx_median_is_within_rank_error_bound(result_of):
    days_to_win = defaultdict(list)
    for deal in result_of(staging.stg_crm_deals).to_pylist():
        closed = deal["closed_date"]
        created = deal["created_date"]
        if deal["outcome"] == "won" and not deal["is_test"] and closed and created:
            days_to_win["month", closed.replace(day=1)].append((closed - created).days)
            days_to_win["year", closed.replace(month=1, day=1)].append(
                (closed - created).days
            )
    estimates = result_of(dashboard.approx_days_to_win).to_pylist()
    assert len(estimates) == len(days_to_win)
    for row in estimates:
        values = sorted(days_to_win[row["grain"], row["period_start"]])
        ranks = [
            rank for rank, value in enumerate(values, 1) if value == row["median_days"]
        ]
        assert row["deals"] == len(values)
        assert (
            min(abs(rank - len(values) / 2) for rank in ranks) <= len(values) / 100 + 1
        )


def test_approx_distinct_users_is_within_five_percent(result_of):
    user_ids_by_group = defaultdict(list)
    for session in result_of(staging.stg_web_sessions).to_pylist():
        day = session["session_date"]
        for period in (("week", get_week_ending(day)), ("month", day.replace(day=1))):
            for channel in (session["channel_group"], "(all)"):
                user_ids_by_group[*period, channel].append(session["user_pseudo_id"])
    estimates = result_of(dashboard.approx_web_users).to_pylist()
    assert len(estimates) == len(user_ids_by_group)
    for row in estimates:
        user_ids = user_ids_by_group[row["grain"], row["period"], row["channel_group"]]
        assert row["sessions"] == len(user_ids)
        assert abs(row["users"] - len(set(user_ids))) <= max(
            2, 0.05 * len(set(user_ids))
        )


def test_win_model_meets_holdout_auc_and_calibration_thresholds(spark, data_root):
    quality = evaluate_holdout(
        dashboard.deal_win_model(spark, str(data_root / "sf0.1"))
    )
    assert quality.deals >= 500
    assert quality.area_under_roc >= 0.70
    assert abs(quality.mean_probability - quality.win_rate) <= 0.05


def make_deal(key, year, stage, **fields):
    return landed(
        "deals",
        key,
        {"Created_Time": f"{year}-06-01T00:00:00Z", "Stage": stage, **fields},
    )


def test_win_model_fits_on_training_split_only_and_scores_edge_cases(warehouse):
    stage_by_source = {"Referral": "Closed Won", "Flyer": "Closed Lost"}
    deals = [
        make_deal(f"{source}{n}", 2025, stage, Lead_Source=source)
        for source, stage in stage_by_source.items()
        for n in range(20)
    ]
    deals += [
        make_deal(f"late{n}", 2026, "Closed Won", Lead_Source="Flyer", Probability=n)
        for n in range(99)
    ]
    deals += [
        make_deal("odd", 2026, None, Lead_Source="Unseen", Amount=-5),
        make_deal("bare", 2025, None),
    ]
    append_raw_rows(warehouse, raw_crm=deals)
    scores = dict(
        rows(Tables(warehouse).build(deal_win_model), "deal_id", "win_probability")
    )
    assert (
        scores["late0"]
        == scores["late98"]
        == scores["Flyer0"]
        < 0.5
        < scores["Referral0"]
    )
    assert 0 < scores["odd"] < 1 and 0 < scores["bare"] < 1


def test_win_model_falls_back_to_base_rate_without_both_training_classes(warehouse):
    append_raw_rows(
        warehouse,
        raw_crm=[make_deal("1", 2026, "Closed Won"), make_deal("2", 2025, None)],
    )
    scored_df = Tables(warehouse).build(deal_win_model)
    assert rows(scored_df) == [("1", "test", True, 0.5), ("2", "open", None, 0.5)]
    assert evaluate_holdout(scored_df).area_under_roc is None


def add_deals_after_observing(warehouse):
    """Run an observed write, as ingest jobs do, then append deals separable by lead source."""
    materialize_observed(warehouse.spark.range(1), "observed", last=F.max("id"))
    deals = [
        make_deal(f"{source}{year}-{n}", year, stage, Lead_Source=source)
        for source, stage in {"Referral": "Closed Won", "Flyer": "Closed Lost"}.items()
        for year in (2025, 2026)
        for n in range(5)
    ]
    append_raw_rows(warehouse, raw_crm=deals)


def test_win_model_scores_deals_after_observed_write(warehouse):
    add_deals_after_observing(warehouse)
    scores = rows(Tables(warehouse).build(deal_win_model), "is_won", "win_probability")
    assert len(scores) == 20
    assert all(is_won == (probability > 0.5) for is_won, probability in scores)


def test_win_model_quality_is_published_after_observed_write(warehouse):
    add_deals_after_observing(warehouse)
    [quality] = Tables(warehouse).publish(deal_win_model_quality, "reports").collect()
    assert (quality.deals, quality.win_rate, quality.area_under_roc) == (10, 0.5, 1.0)
    assert abs(quality.mean_probability - 0.5) < 1e-3
