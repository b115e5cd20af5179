"""Ticket reports on small made-up tickets, with results worked out by hand."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from supportlens.plans import ticket_reports

SCHEMA = pa.schema(
    [
        ("ticket_id", pa.int64()),
        ("event_type", pa.string()),
        ("event_at", pa.timestamp("us")),
        ("interaction_id", pa.int64()),
        ("agent_company", pa.string()),
        ("reason_code", pa.string()),
    ]
)


def backlog(spark, folder, events):
    rows = [dict(zip(SCHEMA.names, (ticket, kind, at, None, company, None), strict=True)) for ticket, kind, at, company in events]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "ticket_events.parquet")
    return {(r["day"].day, r["agent_company"]): (r["open_tickets"], r["open_over_7d"]) for r in ticket_reports.ticket_backlog(spark, str(folder)).collect()}


def test_backlog_follows_tickets_between_providers(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2024, 5, day, hour)
    events = [
        (1, "opened", at(1), "A"),  # at midnight: exactly a week old at the end of day 7
        (1, "contact", at(10, 9), None),
        (2, "opened", at(2, 8), "A"),
        (2, "solved", at(2, 8), "A"),  # at the same time, so it counts last
        (2, "contact", at(3, 8), "A"),  # opens it again
        (2, "opened", at(3, 8), "B"),  # the greater provider comes later
        (2, "solved", at(11, 1), "B"),
        (3, "Opened", at(1), "C"),  # another spelling is no event
    ]
    got = backlog(spark, tmp_path, events * 2)
    assert len(got) == 11 * 3
    assert [got[day, "A"] for day in range(1, 12)] == [(1, 0)] * 7 + [(1, 1)] * 2 + [(0, 0)] * 2
    assert [got[day, "B"] for day in range(1, 12)] == [(0, 0)] * 2 + [(1, 0)] * 7 + [(1, 1), (0, 0)]
    assert [got[day, None] for day in range(1, 12)] == [(0, 0)] * 9 + [(1, 1)] * 2


def test_backlog_of_no_events_is_empty(spark, tmp_path):
    assert backlog(spark, tmp_path, []) == {}
