"""Small hand-worked cases with expected results worked out on paper."""

import pandas as pd
import pytest

from supportlens.operators.threads import with_thread_gaps
from supportlens.operators.periods import with_periods
from supportlens.plans import cost_reports, demand_reports, quality_reports, recontact_reports, survey_reports
from tables import HAND_WORKED, interaction_frame, write_tables


@pytest.fixture(scope="module")
def hand(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hand"), interaction_frame(HAND_WORKED))


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_gaps_follow_day_then_id(spark, hand):
    seq = recontact_reports.analytical_resolution(spark, hand)
    gaps = {r["interaction_id"]: r["days_to_next"] for r in rows(seq) if r["is_resolving_interaction"]}
    assert gaps == {2: 0, 4: 7, 5: 8, 6: None, 7: None, 8: 3, 10: None, 12: 30, 14: 14, 15: None}


def test_resolution_curve(spark, hand):
    (r,) = rows(recontact_reports.resolution_window_curve(spark, hand))
    assert r["total_resolving_interactions"] == 10 and r["resolving_with_recontact"] == 6
    got = [r[f"pct_recontact_within_{t}d"] for t in (1, 3, 7, 10, 14, 30)]
    assert got == pytest.approx([1 / 6, 2 / 6, 3 / 6, 4 / 6, 5 / 6, 1.0])


def test_channel_ranking(spark, hand):
    got = {
        (r["merchant_country"], r["interaction_channel"]): (r["resolving_interactions"], r["resolving_with_recontact_7d"], r["rank"])
        for r in rows(recontact_reports.channel_performance_by_country(spark, hand))
    }
    assert got == {
        ("BE", "call"): (1, 0, 1),
        ("BE", "email"): (1, 0, 1),
        ("BE", "chat"): (1, 1, 2),
        ("IE", None): (1, 0, 1),
        ("IE", "chat"): (1, 0, 1),
        ("NL", "chat"): (1, 0, 1),
        ("NL", "call"): (2, 1, 2),
        ("NL", "email"): (2, 1, 2),
    }


def test_provider_ranking(spark, hand):
    got = {r["agent_company"]: (r["resolving_interactions"], r["rank"]) for r in rows(recontact_reports.agent_company_performance(spark, hand))}
    assert got == {"COMPANY_3": (4, 1), "COMPANY_1": (3, 2), "COMPANY_2": (3, 2)}


def test_product_repeats(spark, hand):
    got = {
        (r["classification_product"], r["mcc_group"]): (r["merchants_on_product"], r["merchants_with_2plus_contacts"])
        for r in rows(demand_reports.product_repeat_contacts(spark, hand))
    }
    assert got == {("misc", None): (2, 2), ("hardware", "retail"): (1, 1), ("profile", "food"): (1, 1),
                   ("banking", "retail"): (1, 0), ("profile", None): (1, 0)}


def test_cost_allocation(spark, hand):
    got = {r["interaction_channel"]: r for r in rows(cost_reports.channel_cost_allocation(spark, hand))}
    assert set(got) == {"email", "call", "chat"}
    assert got["email"]["interactions"] == 3 and got["email"]["total_handling_sec"] == 9000
    assert got["call"]["allocated_cost"] == pytest.approx(125000)
    assert got["chat"]["cost_per_interaction"] == pytest.approx(15625)
    assert sum(r["allocated_cost"] for r in got.values()) == pytest.approx(500000)


def test_cap_uses_rank_not_interpolation(spark, tmp_path):
    base = [(100 + i, "M9", 1, "NL", "x", "email", "p", f"2024-12-{(i % 28) + 1:02d} 10:00:00", True, 1, 100 * (i + 1)) for i in range(19)]
    base.append((200, "M9", 1, "NL", "x", "email", "p", "2024-12-20 10:00:00", True, 1, 500000))
    folder = write_tables(tmp_path / "cap", interaction_frame(base))
    (r,) = rows(cost_reports.channel_cost_allocation(spark, folder))
    assert r["total_handling_sec"] == 20900 and r["avg_handling_sec"] == 1045
    assert r["cost_per_interaction"] == pytest.approx(25000)
    caps = rows(cost_reports.capped_handling_times(spark, folder))
    assert {c["p95_cap"] for c in caps} == {1900.0}
    assert all(c["handling_time_capped"] <= c["handling_time"] for c in caps)


def test_data_checks_hide_unmeasured_groups(spark, hand):
    shown = rows(quality_reports.monthly_data_checks(spark, hand))
    profile = rows(quality_reports.monthly_quality_profile(spark, hand))
    assert len(profile) == 11 and len(shown) == 10
    be_chat = [r for r in shown if r["merchant_country"] == "BE" and r["interaction_channel"] == "chat"][0]
    assert (be_chat["total_interactions"], be_chat["distinct_merchants"], be_chat["resolving_share"]) == (2, 2, 0.5)
    null_channel = [r for r in shown if r["interaction_channel"] is None][0]
    assert null_channel["distinct_channels"] == 0


def test_merchant_tiers_count_null_as_one_merchant(spark, hand):
    (r,) = rows(demand_reports.merchant_contact_distribution(spark, hand))
    assert (r["merchants"], r["merchants_2plus"], r["merchants_5plus"], r["merchants_10plus"]) == (4, 4, 1, 0)


def test_analytical_resolution(spark, hand):
    got = {r["interaction_id"] for r in rows(recontact_reports.analytical_resolution(spark, hand)) if r["is_analytically_resolved"]}
    assert got == {5, 6, 7, 10, 12, 14, 15}
    wide = {r["interaction_id"] for r in rows(recontact_reports.analytical_resolution(spark, hand, window_days=10)) if r["is_analytically_resolved"]}
    assert 5 not in wide


def test_lookahead_sees_january_follow_ups(spark, hand):
    plain = {(r["merchant_country"], r["interaction_channel"]): r["resolving_with_recontact_7d"] for r in rows(recontact_reports.channel_performance_by_country(spark, hand))}
    ahead = {(r["merchant_country"], r["interaction_channel"]): r["resolving_with_recontact_7d"] for r in rows(recontact_reports.recontact_with_lookahead(spark, hand))}
    assert plain[("BE", "email")] == 0 and ahead[("BE", "email")] == 1


def test_latest_version_wins_and_repeats_collapse(spark, tmp_path):
    frame = interaction_frame(HAND_WORKED)
    again = frame[frame.interaction_id == 2].copy()
    corrected = again.copy()
    corrected["is_resolving_interaction"] = False
    corrected["loaded_at"] = corrected["loaded_at"] + pd.Timedelta(days=3)
    folder = write_tables(tmp_path / "versions", pd.concat([frame, again, corrected], ignore_index=True))
    (r,) = rows(recontact_reports.resolution_window_curve(spark, folder))
    assert r["total_resolving_interactions"] == 9


def test_empty_table_keeps_schema(spark, tmp_path):
    folder = write_tables(tmp_path / "empty", interaction_frame([]))
    for report in (quality_reports.monthly_data_checks, recontact_reports.resolution_window_curve,
                   recontact_reports.channel_performance_by_country, cost_reports.channel_cost_allocation):
        df = report(spark, folder)
        assert df.count() == 0 and len(df.columns) > 3


def test_zero_hours_give_null_costs(spark, tmp_path):
    base = [(i, "M1", 1, "NL", "x", "call", "p", "2024-12-05 10:00:00", True, 1, 0) for i in range(1, 4)]
    folder = write_tables(tmp_path / "zero", interaction_frame(base))
    (r,) = rows(cost_reports.channel_cost_allocation(spark, folder))
    assert r["share_of_eff_hours"] is None and r["allocated_cost"] is None


def test_thread_gaps_with_periods_directly(spark):
    df = spark.createDataFrame(interaction_frame(HAND_WORKED))
    seq = with_thread_gaps(with_periods(df))
    assert seq.count() == len(HAND_WORKED)


def test_journey_paths(spark, hand):
    got = {(r["first_channel"], r["second_channel"], r["third_channel"]): (r["paths"], r["threads"], r["rank"])
           for r in rows(recontact_reports.merchant_journey_paths(spark, hand))}
    # M1 hardware runs 2 > 3 > 4 (gaps 0, 2) and 3 > 4 > 5 (gaps 2, 7); 4 > 5 > 6 breaks on the 8-day gap.
    assert got == {("call", "chat", "email"): (1, 1, 1), ("chat", "email", "chat"): (1, 1, 1)}


def test_journey_paths_cross_month_end_and_keep_null_steps(spark, tmp_path):
    extra = [
        (20, None, 1, "IE", None, "chat", "misc2", "2024-12-28 09:00:00", True, 10, 100),
        (21, None, 1, "IE", None, None, "misc2", "2024-12-30 09:00:00", True, 10, 100),
        (22, None, 1, "IE", None, "call", "misc2", "2025-01-05 09:00:00", True, 10, 100),
        (23, None, 1, "IE", None, "email", "misc2", "2025-01-06 09:00:00", True, 10, 100),
    ]
    folder = write_tables(tmp_path / "journeys", interaction_frame(HAND_WORKED + extra))
    got = {(r["first_channel"], r["second_channel"], r["third_channel"]): r["paths"]
           for r in rows(recontact_reports.merchant_journey_paths(spark, folder))}
    # 20 and 21 start in December and finish in January; 22 starts in January and is not counted.
    assert got == {("call", "chat", "email"): 1, ("chat", "email", "chat"): 1, ("chat", None, "call"): 1, (None, "call", "email"): 1}


def test_home_channel_fit(spark, tmp_path):
    contacts = [
        (1, "M1", 1, "NL", "x", "call", "p", "2024-12-02 10:00:00", True, 1, 60),
        (2, "M1", 1, "NL", "x", "call", "p", "2024-12-04 10:00:00", False, 1, 60),
        (3, "M2", 1, "NL", "x", "chat", "p", "2024-12-02 10:00:00", True, 1, 60),
        (4, "M3", 1, "NL", "x", "email", "p", "2024-12-02 10:00:00", True, 1, 60),
        (5, "M4", 1, "NL", "x", "call", "p", "2024-12-02 10:00:00", True, 1, 60),
        (6, "M5", 1, "NL", "x", "call", "p", "2024-12-02 10:00:00", True, 1, 60),
        (7, "M6", 1, "NL", "x", "call", "p", "2024-12-02 10:00:00", True, 1, 60),
        (8, "M7", 1, "NL", "x", None, "p", "2024-12-02 10:00:00", True, 1, 60),
    ]
    frame = interaction_frame(contacts)
    frame["agent_id"] = ["A1", "A1", "A1", "A1", "A2", "A9", None, "A1"]
    day = pd.Timestamp("2024-01-01").date()
    # A1 is listed twice for calls and once for chat; A2 has no home channel; A9 is not listed.
    roster = pd.DataFrame(
        [("A1", "COMPANY_1", "call", "NL", day, None), ("A1", "COMPANY_1", "call", "NL", day, None),
         ("A1", "COMPANY_1", "chat", "NL", day, None), ("A2", "COMPANY_1", None, "NL", day, None)],
        columns=["agent_id", "agent_company", "home_channel", "desk_country", "active_from", "active_to"],
    )
    folder = write_tables(tmp_path / "fit", frame, agents=roster)
    got = {r["channel_fit"]: (r["resolving_interactions"], r["resolving_with_recontact_7d"])
           for r in rows(recontact_reports.home_channel_recontact(spark, folder))}
    # home: 1 (recontacted by 2) and 3; off_home: 4 (email), 5 (no home channel) and 8 (null channel);
    # unrostered: 6 (unknown agent) and 7 (null agent).
    assert got == {"home": (2, 1), "off_home": (3, 0), "unrostered": (2, 0)}


def test_first_contact_resolution(spark, hand):
    got = {r["classification_product"]: (r["threads"], r["settled_first_contact"])
           for r in rows(recontact_reports.first_contact_resolution_by_product(spark, hand))}
    # hardware opens with 2, followed the same day by 3; profile opens with 8, back after 3 days;
    # the two misc threads (M3 and the null merchant) open with gaps of 30 and 14 days.
    assert got == {"hardware": (1, 0), "banking": (1, 1), "profile": (1, 0), "misc": (2, 2)}


def test_survey_response_delay(spark, tmp_path):
    ts = pd.Timestamp
    # Answers to December calls 2, 6 and 12, one with no submission time and one to an unknown contact.
    responses = pd.DataFrame(
        [(1, 2, ts("2024-12-01 17:00:00.900"), 5, 9, "en", None),
         (2, 6, ts("2024-12-28 12:00:00"), 4, 8, "en", None),
         (3, 12, ts("2024-11-30 23:00:00"), 3, 7, "en", None),
         (4, 2, None, 5, 9, "en", None),
         (5, 999, ts("2024-12-02 10:00:00"), 5, 9, "en", None)],
        columns=["response_id", "interaction_id", "submitted_at", "csat_score", "nps_score", "locale", "comment"],
    )
    folder = write_tables(tmp_path / "delay", interaction_frame(HAND_WORKED), csat=responses)
    got = {(str(r["month"]), r["interaction_channel"]): r for r in rows(survey_reports.survey_response_delay(spark, folder))}
    assert list(got) == [("2024-12-01", "call")]
    r = got[("2024-12-01", "call")]
    # Delays of -3,600, 7,200 (7,200.9 truncated) and 864,000 seconds: median is rank 2, p95 rank 3.
    assert r["responses"] == 3 and r["before_contact"] == 1
    assert r["median_delay_hours"] == 2.0 and r["p95_delay_hours"] == 240.0
    assert r["answered_within_share"] == pytest.approx(1 / 3)


def test_agent_handling_time_quantiles(spark, tmp_path):
    frame = interaction_frame(HAND_WORKED)
    frame.loc[frame["interaction_id"].isin([9, 12]), "agent_id"] = "A2"
    folder = write_tables(tmp_path / "agents", frame)
    got = {(r["agent_company"], r["agent_id"]): r for r in rows(cost_reports.agent_handling_time_quantiles(spark, folder))}
    # COMPANY_1 in December: A1 handled 2 and 6 (600, 900 s), A2 handled 9 and 12 (300, 1800 s);
    # the provider's four values put the median at rank 2 (600) and p95 at rank 4 (1800).
    a1, a2 = got[("COMPANY_1", "A1")], got[("COMPANY_1", "A2")]
    assert (a1["contacts_measured"], a1["median_handling_sec"], a1["p95_handling_sec"]) == (2, 600.0, 900.0)
    assert (a2["contacts_measured"], a2["median_handling_sec"], a2["p95_handling_sec"]) == (2, 300.0, 1800.0)
    assert (a1["provider_median_sec"], a1["provider_p95_sec"], a1["p95_vs_provider"]) == (600.0, 1800.0, 0.5)
    assert a2["p95_vs_provider"] == 1.0
    # The same agent id under another provider is its own group: COMPANY_2 has 900, 1200, 2400 and 5400 s.
    c2 = got[("COMPANY_2", "A1")]
    assert (c2["contacts_measured"], c2["median_handling_sec"], c2["p95_handling_sec"]) == (4, 1200.0, 5400.0)


def test_recommended_window(spark, hand):
    got = {r["threshold_days"]: (r["daily_gain"], r["is_recommended"]) for r in rows(recontact_reports.recommend_resolution_window(spark, hand))}
    # The curve rises by a sixth at each threshold; only the 16 days after day 14 bring less than 2 points a day.
    assert [t for t, (_, best) in got.items() if best] == [14]
    assert got[1][0] == pytest.approx(1 / 12) and got[14][0] == pytest.approx(1 / 96) and got[30][0] is None


def test_month_without_anchors_has_a_row(spark, tmp_path):
    contact = (1, "M1", 1, "NL", "x", "call", "p", "2024-12-05 10:00:00", False, 1, 60)
    folder = write_tables(tmp_path / "open", interaction_frame([contact]))
    (r,) = rows(recontact_reports.resolution_window_curve(spark, folder))
    assert (r["total_resolving_interactions"], r["resolving_with_recontact"], r["pct_recontact_within_30d"]) == (0, 0, None)
    advice = rows(recontact_reports.recommend_resolution_window(spark, folder))
    assert [r["threshold_days"] for r in advice if r["is_recommended"]] == [30] and len(advice) == 6


def test_response_times(spark, hand):
    got = {r["interaction_channel"]: tuple(r.values())[1:] for r in rows(cost_reports.response_time_sla(spark, hand, target_seconds=25))}
    # Calls were answered after 20, 25, 30 and 40 seconds; one of the five chats was not measured.
    assert got == {"call": (4, 28.75, 25.0, 40.0, 0.5), "chat": (4, 12.5, 10.0, 20.0, 1.0),
                   "email": (3, 4200.0, 3600.0, 7200.0, 0.0), None: (1, 60.0, 60.0, 60.0, 0.0)}


def test_scorecards(spark, hand):
    channels = {r["interaction_channel"]: r for r in rows(cost_reports.channel_scorecard(spark, hand))}
    # Overall 3 of 10 anchors come back and a contact costs 500,000 / 11; email alone is worse in both.
    assert {c: r["label"] for c, r in channels.items()} == {"call": "monitor", "chat": "monitor", "email": "redesign", None: "monitor"}
    assert channels["chat"]["demand_share"] == pytest.approx(5 / 13) and channels["call"]["rate_7d"] == pytest.approx(1 / 3)
    providers = {r["agent_company"]: r["label"] for r in rows(cost_reports.provider_scorecard(spark, hand))}
    # COMPANY_3 has 1 of 4 back and handles cheap chats; COMPANY_2 has 1 of 3 back and most of the email hours.
    assert providers == {"COMPANY_1": "monitor", "COMPANY_2": "redesign", "COMPANY_3": "favour"}


def test_clean_months(spark, tmp_path):
    domains = quality_reports.DOMAINS
    n = max(map(len, domains.values()))
    contacts = [(m * 100 + i, f"M{i}", 1, "NL", "x", "call", "p", f"2024-{m}-05 10:00:00", True, 1, 60) for m in (10, 11, 12) for i in range(n)]
    frame = interaction_frame(contacts)
    for column, values in domains.items():
        frame[column] = [values[i % len(values)] for i in range(n)] * 3
    # November lacks a country, December a third or more of its handling times.
    missing = domains["merchant_country"][0]
    november, december = frame["created_at"].dt.month == 11, frame["created_at"].dt.month == 12
    frame.loc[november & (frame["merchant_country"] == missing), "merchant_country"] = domains["merchant_country"][1]
    frame.loc[december & (frame["interaction_id"] % 100 < (n + 2) // 3), "interaction_handling_time"] = None
    folder = write_tables(tmp_path / "months", frame)
    got = {r["month"].month: (r["rows"], r["all_present"], r["is_usable"]) for r in rows(quality_reports.clean_months(spark, folder, max_null_share=0.3))}
    assert got == {10: (n, True, True), 11: (n, False, False), 12: (n, True, False)}
