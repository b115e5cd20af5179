"""Restated months, low-score alerts, recovered codes, costs of returns, words and segments on small cases worked by hand.

Merchants, answers and comments are made up for the tests.
"""

import datetime as dt
import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supportlens.operators.threads import with_thread_gaps
from supportlens.plans import cost_reports, demand_reports, quality_reports, recontact_reports, stream_jobs, survey_reports
from supportlens.plans.common import current_contacts
from supportlens.streaming.daily_counts import read_closed_days, start_daily_counts
from supportlens.streaming.low_scores import read_alerts, start_low_score_alerts
from tables import CSAT_SCHEMA, HAND_WORKED, INTERACTION_SCHEMA, interaction_frame, write_tables


def answers(*rows):
    at = dt.datetime(2024, 12, 20)
    return pd.DataFrame([(i, contact, at, score, None, locale, comment) for i, contact, score, locale, comment in rows], columns=CSAT_SCHEMA.names)


def loaded(frame, **days):
    """The contacts with other load times, given by contact id as ``_<id>``."""
    frame = frame.copy()
    for i, day in days.items():
        frame.loc[frame.interaction_id == int(i[1:]), "loaded_at"] = pd.Timestamp(day)
    return frame


@pytest.fixture(scope="module")
def hand(tmp_path_factory):
    corrected = loaded(interaction_frame([r for r in HAND_WORKED if r[0] == 4]), _4="2025-01-10").assign(is_resolving_interaction=False, agent_company="COMPANY_9")
    contacts = pd.concat([loaded(interaction_frame(HAND_WORKED), _5="2025-01-03 00:00:00"), corrected, corrected])
    csat = answers((1, 4, 2, "nl-BE", "Slecht, SLECHT café"), (2, 4, 1, "nl-NL", " slecht "), (3, 5, 5, "nl-BE", "goed café"), (4, 8, None, "fr-CH", "mal"),
                   (5, 999, 1, "nl-BE", "weg"), (6, 14, 1, None, "1 2 ☹"), (7, 7, 4, None, None))
    return write_tables(tmp_path_factory.mktemp("hand") / "t", contacts, csat=csat, links=pd.DataFrame(
        [(14, 12, None, dt.datetime(2024, 12, 7)), (12, 14, None, None), (15, 14, None, None), (9, 9, None, None), (13, 777, None, None)],
        columns=["interaction_id", "original_interaction_id", "link_source", "linked_at"],
    ))


def test_months_are_restated_as_rows_arrive(spark, hand):
    got = {(str(r[0]), r[1]): tuple(r[2:]) for r in quality_reports.monthly_restatement(spark, hand).collect()}
    assert len(got) == 5 * 4
    # Contact 13 arrives after midnight and contact 5 on 3 January: until then contact 4 has no follow-up within
    # seven days. From 10 January on contact 4 isn't resolving. Contacts 2 and 8 come back all the time.
    assert got["2024-12-01", 0][:3] == (11, 9, 2)
    assert got["2024-12-01", 7][:3] == (13, 10, 3)
    assert got["2024-12-01", 14] == (13, 9, 2, 2 / 9, 13, 2 / 9)


def test_restated_months_shuffle_each_version_once_for_all_points_in_time(spark, hand):
    plans = [quality_reports.monthly_restatement(spark, hand, days)._jdf.queryExecution().executedPlan().toString() for days in ([7], [0, 7, 14, 30, 60])]
    assert [p.count("FileScan") for p in plans] == [1, 1]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")


def test_low_scores_alert_with_the_latest_details(spark, hand):
    rows = stream_jobs.stream_low_score_alerts(spark, hand).collect()
    assert sorted((r["response_id"], r["interaction_id"], r["agent_company"]) for r in rows) == [(1, 4, "COMPANY_9"), (2, 4, "COMPANY_9"), (6, 14, "COMPANY_3")]


@pytest.mark.parametrize("answers_first", [True, False])
def test_low_score_alerts_do_not_depend_on_order_batches_or_restarts(spark, hand, tmp_path, answers_first):
    tables = {"csat_responses": pq.read_table(f"{hand}/csat_responses.parquet"), "interactions": pq.read_table(f"{hand}/interactions.parquet")}
    for name in tables:
        (tmp_path / name).mkdir()
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")

    def run():
        start_low_score_alerts(spark, str(tmp_path / "csat_responses"), str(tmp_path / "interactions"), out, progress, max_files_per_trigger=1).awaitTermination()

    order = ["csat_responses", "interactions"] if answers_first else ["interactions", "csat_responses"]
    for name in order:
        table = tables[name]
        for i in range(3):  # newest rows first, so corrected versions come before the ones that they replace
            part = table.take(pa.array(range(table.num_rows - 1 - i, -1, -3)))
            pq.write_table(part, tmp_path / name / f"{i}.parquet")
            if i == 1:
                run()
    run()
    run()
    assert sorted(map(str, read_alerts(spark, out).collect())) == sorted(map(str, stream_jobs.stream_low_score_alerts(spark, hand).collect()))


def test_words_are_compared_within_product_and_language(spark, hand):
    got = {tuple(r[:3]): tuple(r[3:]) for r in survey_reports.complaint_words_by_product(spark, hand).collect()}
    assert got == {("hardware", "nl", "slecht"): (2, 0, None), ("hardware", "nl", "café"): (1, 1, 0.5), ("hardware", "nl", "goed"): (0, 1, 0.0)}
    assert [r[0] for r in spark.createDataFrame([("Café ÉTÉ été, x2y 你好 हिन्दी",)], "t string").select(survey_reports.words_of("t")).collect()] == [
        ["café", "été", "x", "y", "你好", "हिन्दी"]
    ]


def test_expected_and_actual_recontacts_have_one_total(spark, hand, sf0001):
    for tables in (hand, sf0001):
        rows = recontact_reports.provider_mix_adjusted_recontact(spark, tables).collect()
        assert sum(r["expected_7d"] for r in rows) == pytest.approx(sum(r["recontacted_7d"] for r in rows))


def test_returns_are_priced_by_the_contact_that_came_back(spark, hand):
    got = {r[0]: r for r in cost_reports.recontact_cost_by_product(spark, hand).collect()}
    assert sum(r["cost"] for r in got.values()) == pytest.approx(500_000)
    # Contact 4 follows contact 3, which isn't resolving; 3 follows 2 on the same day.
    assert {p: r["returns"] for p, r in got.items()} == {"hardware": 1, "profile": 1, "banking": 0, "misc": 0}
    hours = {p: r["cost"] for p, r in got.items()}
    assert got["profile"]["return_cost"] < hours["profile"] and got["banking"]["return_cost_share"] == 0


def test_the_mart_takes_tables_frames_and_sequenced_contacts(spark, hand, tmp_path):
    def rows(df):
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())

    expected = rows(cost_reports.performance_mart(spark, hand))
    frame = spark.read.parquet(f"{hand}/interactions.parquet")
    frame.createOrReplaceTempView("contacts_of_the_mart_test")
    assert rows(cost_reports.performance_mart(spark, {"interactions": "contacts_of_the_mart_test"})) == expected
    assert rows(cost_reports.performance_mart(spark, {"interactions": frame})) == expected
    sequenced = with_thread_gaps(current_contacts(spark, hand))
    assert rows(cost_reports.performance_mart(spark, {}, sequenced=sequenced, output_dir=str(tmp_path / "mart"))) == expected


def test_the_last_days_of_a_month_are_emitted_by_later_batches(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    days = [["2024-12-30 10:00:00", "2024-12-31 10:00:00"], ["2025-01-05 10:00:00"], ["2025-01-09 10:00:00"]]
    for i, created in enumerate(days):
        rows = [(10 * i + j, "M", 1, "NL", None, "call", "misc", at, True, 1, 1) for j, at in enumerate(created)]
        frame = interaction_frame(rows)
        pq.write_table(pa.Table.from_pandas(frame, schema=INTERACTION_SCHEMA, preserve_index=False), source / f"{i}.parquet")
        start_daily_counts(spark, str(source), str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
        closed = sorted(str(r["day"]) for r in read_closed_days(spark, str(tmp_path / "out")).collect())
        assert closed == [[], ["2024-12-30", "2024-12-31"], ["2024-12-30", "2024-12-31", "2025-01-05"]][i]


def erlang_agents(load, handling, answer=120, answered=0.8):
    """The textbook formula with factorials."""
    n = math.floor(load) + 1
    while True:
        busy = load**n / math.factorial(n) * n / (n - load)
        waits = busy / (sum(load**k / math.factorial(k) for k in range(n)) + busy)
        if waits * math.exp((load - n) * answer / handling) <= 1 - answered:
            return n
        n += 1


def test_staffing_follows_the_textbook_formula(spark, sf001, hand):
    for tables in (sf001, hand):
        rows = demand_reports.staffing_requirement(spark, tables).collect()
        assert rows and {r["interaction_channel"] for r in rows} == {"call", "chat"}
        for r in rows:
            assert r["lines"] == erlang_agents(r["load"], r["avg_handling_sec"])
            assert r["agents"] == (r["lines"] if r["interaction_channel"] == "call" else math.ceil(r["lines"] / 3))
    # Contact 2 is the only call on a Sunday afternoon at three; December 2024 has five Sundays.
    assert [r["contacts_per_hour"] for r in rows if (r["interaction_channel"], r["weekday"], r["hour"]) == ("call", 7, 15)] == [0.2]
