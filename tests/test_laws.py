"""Laws the reports must obey on real tables, whatever the data."""

import pytest
from pyspark.sql import functions as F

from supportlens.plans import cost_reports, demand_reports, recontact_reports


def test_curve_never_falls(spark, sf001):
    for r in recontact_reports.resolution_window_curve(spark, sf001).collect():
        shares = [r[f"pct_recontact_within_{t}d"] for t in (1, 3, 7, 10, 14, 30)]
        assert all(a <= b for a, b in zip(shares, shares[1:]))


def test_rankings_count_the_same_anchors(spark, sf001):
    curve = recontact_reports.resolution_window_curve(spark, sf001).first()["total_resolving_interactions"]
    by_country = recontact_reports.channel_performance_by_country(spark, sf001).agg(F.sum("resolving_interactions")).first()[0]
    by_provider = recontact_reports.agent_company_performance(spark, sf001).agg(F.sum("resolving_interactions")).first()[0]
    assert curve == by_country == by_provider


@pytest.mark.parametrize(
    "report", [cost_reports.channel_cost_allocation, cost_reports.provider_cost_allocation, cost_reports.channel_cost_allocation_approx]
)
def test_costs_sum_to_budget(spark, sf001, report):
    for r in report(spark, sf001).groupBy("month").agg(F.sum("allocated_cost").alias("c")).collect():
        assert r["c"] == pytest.approx(500000)


def test_each_month_costs_sum_to_budget(spark, sf001):
    totals = cost_reports.channel_cost_allocation_all_months(spark, sf001).groupBy("month").agg(F.sum("allocated_cost").alias("c"))
    for r in totals.collect():
        assert r["c"] is None or r["c"] == pytest.approx(500000)


def test_capping_never_raises(spark, sf001):
    assert cost_reports.capped_handling_times(spark, sf001).where(F.col("handling_time_capped") > F.col("handling_time")).count() == 0


def test_quantiles_are_ordered(spark, sf001):
    for r in cost_reports.handling_time_distribution(spark, sf001).collect():
        values = [r[c] for c in ("ht_min", "ht_p20", "ht_p40", "ht_p60", "ht_p80", "ht_max")]
        if values[0] is not None:
            assert values == sorted(values)


def test_switching_shares_sum_to_one(spark, sf001):
    for r in recontact_reports.channel_switching_matrix(spark, sf001).groupBy("from_channel").agg(F.sum("share_of_from").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)


def test_wilson_interval_contains_rate(spark, sf001):
    for r in recontact_reports.recontact_rate_confidence(spark, sf001).collect():
        assert 0 <= r["ci_low"] <= r["rate_7d"] + 1e-12 and r["rate_7d"] <= r["ci_high"] + 1e-12 <= 1 + 1e-12


def test_tiers_never_rise(spark, sf001):
    for r in demand_reports.merchant_contact_distribution(spark, sf001).collect():
        assert r["merchants_2plus"] >= r["merchants_5plus"] >= r["merchants_10plus"]


def test_provider_shares_sum_to_one(spark, sf001):
    for r in demand_reports.provider_channel_mix(spark, sf001).groupBy("agent_company").agg(F.sum("share_of_provider").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted((str(tuple(r)) for r in recontact_reports.channel_performance_by_country(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted((str(tuple(r)) for r in recontact_reports.channel_performance_by_country(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
