"""Approximate non-additive metrics, computed with mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of, week_ending
from tallyhouse.marts.sales import exclude_test_deals
from tallyhouse.models import model
from tallyhouse.operators.periods import explode_grains
from tallyhouse.staging import crm, web

# The approximate median has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^15 registers give distinct counts a standard error of about 0.6%.
HLL_PRECISION_BITS = 15


@model(crm.deals)
def approx_days_to_win(deals: DataFrame) -> DataFrame:
    """Estimate the median days from deal creation to win, per closing month and year."""
    periods = explode_grains(
        month=month_of("closed_date"), year=F.trunc("closed_date", "year")
    )
    return (
        exclude_test_deals(deals)
        .filter(F.col("outcome") == "won")
        .withColumn("days", F.datediff("closed_date", "created_date"))
        .dropna(subset=["days"])
        .select("days", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("deals"),
            F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).alias("median_days"),
        )
    )


@model(web.web_sessions)
def approx_web_users(sessions: DataFrame) -> DataFrame:
    """Estimate distinct visitors per week and month, by channel and across all channels.

    HyperLogLog sketches are built once per day and channel, then merged for each coarser grain.
    """
    daily_sketches = sessions.groupBy("session_date", "channel_group").agg(
        F.count("*").alias("sessions"),
        # Hash the ID first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("user_pseudo_id"), HLL_PRECISION_BITS).alias(
            "visitors"
        ),
    )
    periods = explode_grains(
        week=week_ending("session_date"), month=month_of("session_date")
    )
    channels = F.array_distinct(F.array("channel_group", F.lit("(all)")))
    return (
        daily_sketches.select("*", periods.alias("grain", "period"))
        .withColumn("channel_group", F.explode(channels))
        .groupBy("grain", "period", "channel_group")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("users"),
        )
    )
