"""Plan checks and randomised properties of the core stages.

Plan checks read the physical plan Spark builds for each report: no Python
evaluation anywhere, and the Parquet scan carries only the columns the report
uses. Property tests compare the thread and current-version stages with brute
force on randomly generated small inputs (made up for the tests), including
null keys, same-day contacts and repeated deliveries.
"""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supportlens.operators.current import latest_version
from supportlens.operators.threads import with_thread_gaps
from supportlens.plans import cost_reports, demand_reports, quality_reports, recontact_reports, survey_reports

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_REPORTS = [
    quality_reports.monthly_data_checks,
    quality_reports.completeness_trend,
    quality_reports.contract_violations,
    recontact_reports.resolution_window_curve,
    recontact_reports.channel_performance_by_country,
    recontact_reports.agent_company_performance,
    recontact_reports.recontact_cube,
    recontact_reports.channel_switching_matrix,
    recontact_reports.merchant_journey_paths,
    recontact_reports.agent_resolution_quality,
    recontact_reports.home_channel_recontact,
    recontact_reports.first_contact_resolution_by_product,
    survey_reports.survey_response_delay,
    cost_reports.agent_handling_time_quantiles,
    cost_reports.channel_cost_allocation,
    cost_reports.provider_cost_allocation,
    cost_reports.channel_concurrency_sensitivity,
    cost_reports.response_time_sla,
    demand_reports.product_repeat_contacts,
    demand_reports.demand_volumes,
    demand_reports.top_repeat_merchants,
    survey_reports.csat_by_segment,
]


def _physical(df):
    return df._jdf.queryExecution().sparkPlan()


def _scan_columns(df) -> list[set[str]]:
    """Columns read by each Parquet scan of the plan."""
    leaves = _physical(df).collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            out.append(set(leaf.requiredSchema().fieldNames()))
    return out


@pytest.mark.parametrize("report", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_reports_run_without_python(spark, sf0001, report):
    plan = _physical(report(spark, sf0001)).toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def test_cost_scan_reads_only_its_columns(spark, sf0001):
    scans = _scan_columns(cost_reports.channel_cost_allocation(spark, sf0001))
    assert scans and all(
        cols <= {"interaction_id", "created_at", "loaded_at", "interaction_channel", "interaction_handling_time"}
        for cols in scans
    )


def test_ranking_scan_reads_only_its_columns(spark, sf0001):
    scans = _scan_columns(recontact_reports.channel_performance_by_country(spark, sf0001))
    allowed = {"interaction_id", "created_at", "loaded_at", "merchant_code", "classification_product",
               "is_resolving_interaction", "merchant_country", "interaction_channel"}
    assert scans and all(cols <= allowed for cols in scans)


def _brute_gaps(rows):
    threads: dict = {}
    for i, m, p, d in rows:
        threads.setdefault((m, p), []).append((d, i))
    out = {}
    for items in threads.values():
        items.sort()
        for k, (d, i) in enumerate(items):
            out[i] = (items[k + 1][0] - d).days if k + 1 < len(items) else None
    return out


contact_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "M1", "M2"]),
        st.sampled_from([None, "card", "app"]),
        st.integers(min_value=0, max_value=12),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(contact_rows)
def test_thread_gaps_match_brute_force(spark, drawn):
    base = dt.date(2024, 12, 1)
    # Ids are drawn in a shuffled order so that id order and day order disagree.
    rows = [(1000 - 7 * k, m, p, base + dt.timedelta(days=d)) for k, (m, p, d) in enumerate(drawn)]
    pdf = pd.DataFrame(rows, columns=["interaction_id", "merchant_code", "classification_product", "created_day"])
    df = spark.createDataFrame(pdf, "interaction_id long, merchant_code string, classification_product string, created_day date")
    got = {r["interaction_id"]: r["days_to_next"] for r in with_thread_gaps(df).collect()}
    assert got == _brute_gaps(rows)


delivery_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),
        st.integers(min_value=0, max_value=3),
        st.sampled_from([None, "a", "b", "c"]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(delivery_rows)
def test_latest_version_matches_brute_force(spark, drawn):
    base = dt.datetime(2024, 12, 1)
    rows = [(i, base + dt.timedelta(hours=h), v) for i, h, v in drawn]
    expected: dict = {}
    for i, at, v in rows:
        key = (at, v is not None, v or "")
        if i not in expected or key > expected[i][0]:
            expected[i] = (key, v, at)
    pdf = pd.DataFrame(rows, columns=["interaction_id", "loaded_at", "v"])
    df = spark.createDataFrame(pdf, "interaction_id long, loaded_at timestamp_ntz, v string")
    got = {r["interaction_id"]: (r["v"], r["loaded_at"]) for r in latest_version(df).collect()}
    assert got == {i: (v, at) for i, (_, v, at) in expected.items()}
