"""Ingest jobs, the monthly run, approximations and the predictive jobs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from supportlens.plans import cost_reports, demand_reports, ingest_jobs, model_jobs, report_run
from supportlens.plans.common import sequenced_contacts
from supportlens.sources.tables import CurrentTable, SchemaMismatch, materialise_current_table, read_table
from oracle import compare_rows
from tables import HAND_WORKED, interaction_frame, write_tables


def test_reader_fails_on_schema_mismatch(spark, tmp_path):
    frame = interaction_frame(HAND_WORKED).rename(columns={"interaction_channel": "channel"})
    path = tmp_path / "bad"
    path.mkdir()
    frame.to_parquet(path / "interactions.parquet", coerce_timestamps="us")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(path), "interactions")


def test_ingest_rerun_replaces_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(str(tuple(r)) for r in ingest_jobs.ingest_interactions(spark, sf0001, out).collect())
    second = ingest_jobs.ingest_interactions(spark, sf0001, out)
    assert sorted(str(tuple(r)) for r in second.collect()) == first
    assert second.groupBy("interaction_id").count().where("count > 1").count() == 0


def test_rejects_carry_first_failing_rule(spark, tmp_path):
    rows = [(1, "M1", 1, "NL", "x", "call", "p", "2024-12-01 10:00:00", True, -1, -1),
            (2, "M1", 1, "NL", "x", "call", "p", "2024-12-01 10:00:00", True, -5, 10),
            (3, "M1", 1, "NL", "x", "call", "p", "2024-12-01 10:00:00", True, None, None)]
    folder = write_tables(tmp_path / "t", interaction_frame(rows))
    got = {r["interaction_id"]: r["reject_reason"] for r in ingest_jobs.interaction_rejects(spark, folder, str(tmp_path / "o")).collect()}
    assert got == {1: "negative_handling_time", 2: "negative_response_time"}


def test_monthly_run_replaces_month_on_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    first = {r["report"]: r["rows"] for r in report_run.monthly_report_run(spark, sf0001, output_dir=out).collect()}
    second = {r["report"]: r["rows"] for r in report_run.monthly_report_run(spark, sf0001, output_dir=out).collect()}
    assert first == second and len(first) == 6


def test_monthly_run_matches_reports_on_raw_deliveries(spark, sf001, tmp_path):
    month = "2024-12-01"
    paths = report_run.run_month(spark, sf001, str(tmp_path / "reports"), month)
    for name, build in report_run.STANDARD_REPORTS.items():
        direct = build(spark, sf001, month)
        stored = spark.read.parquet(paths[name]).drop("report_month").select(*direct.columns)
        problems = compare_rows(direct.columns, stored.collect(), direct.columns, direct.collect(), rel=1e-9)
        assert not problems, f"{name}: {problems}"


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = demand_reports.approx_distinct_merchants(spark, sf001)
    exact = cost_reports.month_contacts(spark, sf001, None, ["merchant_code", "interaction_channel"]).groupBy(
        "month", "interaction_channel"
    ).agg(F.count_distinct("merchant_code").alias("exact"))
    for r in approx.join(exact, ["month"]).where(approx.interaction_channel.eqNullSafe(exact.interaction_channel)).collect():
        assert abs(r["distinct_merchants_estimate"] - r["exact"]) <= 0.05 * r["exact"] + 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_quantiles_within_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    approx = cost_reports.approx_handling_time_quantiles(spark, tables).collect()
    values = (
        cost_reports.month_contacts(spark, tables, None, ["interaction_channel", "interaction_handling_time"])
        .where(F.col("interaction_handling_time").isNotNull())
        .groupBy("month", "interaction_channel")
        .agg(F.sort_array(F.collect_list(F.col("interaction_handling_time").cast("double"))).alias("v"))
        .collect()
    )
    exact = {(r["month"], r["interaction_channel"]): np.array(r["v"]) for r in values}
    assert len(approx) == len(exact)
    for r in approx:
        v = exact[(r["month"], r["interaction_channel"])]
        n = len(v)
        assert r["measured"] == n
        qs = [r["p50"], r["p90"], r["p95"], r["p99"]]
        assert qs == sorted(qs)
        for q, p in zip(qs, (0.5, 0.9, 0.95, 0.99)):
            first = int(np.searchsorted(v, q, "left")) + 1
            last = int(np.searchsorted(v, q, "right"))
            assert first <= last, f"{q} is not a value of the group"
            target = -(-int(round(p * 100)) * n // 100)
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n


def test_approx_cost_within_two_percent(spark, sf001):
    exact = {r["interaction_channel"]: r for r in cost_reports.channel_cost_allocation(spark, sf001).collect()}
    for r in cost_reports.channel_cost_allocation_approx(spark, sf001).collect():
        e = exact[r["interaction_channel"]]
        assert r["interactions"] == e["interactions"]
        for col in ("total_handling_sec", "avg_handling_sec", "eff_agent_hours", "allocated_cost", "cost_per_interaction"):
            assert r[col] == pytest.approx(e[col], rel=0.02)


def test_heavy_hitters_are_exact(spark, sf001):
    for r in demand_reports.heavy_hitter_merchants(spark, sf001).collect():
        assert r["contacts_estimate"] > 0.01 * r["month_rows"]


def _auc(labels, scores):
    order = pd.Series(scores).rank()
    pos = np.array(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (order[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_beats_chance_on_held_out_month(spark, sf001):
    scores = model_jobs.recontact_risk_model(spark, sf001)
    seq = sequenced_contacts(spark, sf001, None).where(F.col("month") == F.lit("2024-12-01").cast("date"))
    labels = seq.select("interaction_id", F.coalesce(F.col("days_to_next") <= 7, F.lit(False)).cast("int").alias("y"))
    pdf = scores.join(labels, "interaction_id").toPandas()
    assert pdf["risk"].between(0, 1).all()
    assert _auc(pdf["y"].tolist(), pdf["risk"].tolist()) >= 0.56


def test_forecast_matches_least_squares(spark, sf001):
    fc = {(r["interaction_channel"], r["merchant_country"]): r for r in demand_reports.contact_volume_forecast(spark, sf001).collect()}
    monthly = cost_reports.month_contacts(spark, sf001, None, ["interaction_channel", "merchant_country"]).where(
        F.col("month") < F.lit("2025-01-01").cast("date")
    ).groupBy("interaction_channel", "merchant_country", "month").count().toPandas()
    for (ch, co), g in monthly.groupby(["interaction_channel", "merchant_country"], dropna=False):
        key = (None if pd.isna(ch) else ch, None if pd.isna(co) else co)
        x = np.array([(m.year - 2025) * 12 + m.month - 1 for m in g["month"]], dtype=float)
        y = g["count"].to_numpy(dtype=float)
        if len(x) >= 2 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            assert fc[key]["forecast_contacts"] == pytest.approx(max(intercept, 0.0), rel=1e-6, abs=1e-6)


def test_materialised_current_table_gives_same_reports(spark, sf001, tmp_path):
    import shutil

    from supportlens.plans import quality_reports, recontact_reports

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("interactions", "agents", "csat_responses", "followup_links"):
        shutil.copy(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    reports = (
        recontact_reports.channel_performance_by_country,
        recontact_reports.recontact_with_lookahead,
        cost_reports.channel_cost_allocation,
        quality_reports.monthly_data_checks,
    )
    before = [sorted(str(tuple(r)) for r in f(spark, str(folder)).collect()) for f in reports]
    materialise_current_table(spark, str(folder))
    after = [sorted(str(tuple(r)) for r in f(spark, CurrentTable(folder)).collect()) for f in reports]
    assert before == after
    plan = recontact_reports.channel_performance_by_country(spark, CurrentTable(folder))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "SortAggregate" not in plan


def _corrected(frame, contact, created_at):
    """A later version of a contact that was created at another time."""
    row = frame[frame.interaction_id == contact].copy()
    row["created_at"] = pd.Timestamp(created_at)
    row["loaded_at"] = pd.Timestamp("2025-02-01")
    return row


def test_ingest_rerun_moves_contact_to_its_new_month(spark, tmp_path):
    frame = interaction_frame(HAND_WORKED[:1])
    out = str(tmp_path / "out")
    ingest_jobs.ingest_interactions(spark, write_tables(tmp_path / "a", frame), out).collect()
    moved = pd.concat([frame, _corrected(frame, 1, "2024-12-02 10:00:00")])
    ingest_jobs.ingest_interactions(spark, write_tables(tmp_path / "b", moved), out).collect()
    stored = spark.read.parquet(f"{out}/interactions_valid").collect()
    assert [(r["interaction_id"], str(r["month"])) for r in stored] == [(1, "2024-12-01")]


def test_monthly_rerun_without_contacts_clears_the_month(spark, tmp_path):
    out = str(tmp_path / "reports")
    full, empty = (write_tables(tmp_path / n, interaction_frame(r)) for n, r in (("full", HAND_WORKED), ("empty", [])))
    assert all(r["rows"] for r in report_run.monthly_report_run(spark, full, output_dir=out).collect())
    november = report_run.run_month(spark, full, out, "2024-11-01")["product_repeat_contacts"]
    assert {r["report"]: r["rows"] for r in report_run.monthly_report_run(spark, empty, output_dir=out).collect()} == dict.fromkeys(report_run.STANDARD_REPORTS, 0)
    assert [str(r[0]) for r in spark.read.parquet(november).select("report_month").distinct().collect()] == ["2024-11-01"]


def test_current_table_with_newer_deliveries(spark, tmp_path):
    frame = interaction_frame(HAND_WORKED)
    folder = write_tables(tmp_path / "tables", frame)
    materialise_current_table(spark, folder)
    # Contact 1 moves into December, contact 8 out of it, and contact 99 is new.
    new = _corrected(frame, 12, "2024-12-03 10:00:00").assign(interaction_id=99)
    later = pd.concat([frame, _corrected(frame, 1, "2024-12-01 08:00:00"), _corrected(frame, 8, "2024-10-02 12:00:00"), new])
    write_tables(tmp_path / "tables", later)
    for build in report_run.STANDARD_REPORTS.values():
        expected = build(spark, folder, "2024-12-01")
        got = build(spark, CurrentTable(folder, deliveries=folder), "2024-12-01")
        assert got.collect() == expected.collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan and "PartitionFilters: [isnotnull(month" in plan


def test_reports_read_frames_and_catalogue_tables(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", interaction_frame(HAND_WORKED))
    contacts = spark.read.parquet(f"{folder}/interactions.parquet")
    contacts.createOrReplaceTempView("support_contacts")
    for build in report_run.STANDARD_REPORTS.values():
        expected = build(spark, folder, "2024-12-01").collect()
        assert build(spark, {"interactions": contacts}, "2024-12-01").collect() == expected
        assert build(spark, {"interactions": "support_contacts"}, "2024-12-01").collect() == expected


def test_forecast_of_a_held_out_month(spark, sf001):
    """December, forecast from earlier months, against the plain mean of each series' history."""
    series = ["interaction_channel", "merchant_country"]
    contacts = cost_reports.month_contacts(spark, sf001, None, series).groupBy(*series, "month").count().toPandas().fillna("none")
    december = pd.to_datetime(contacts["month"]) == "2024-12-01"
    earlier = contacts[pd.to_datetime(contacts["month"]) < "2024-12-01"].groupby(series)["count"].mean()
    actual = contacts[december].set_index(series)["count"]
    forecast = demand_reports.contact_volume_forecast(spark, sf001, "2024-12-01").toPandas().fillna({c: "none" for c in series})
    error = lambda guess: guess.sub(actual, fill_value=0).abs().sum()
    assert error(forecast.set_index(series)["forecast_contacts"]) <= error(earlier)
