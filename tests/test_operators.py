"""Operators against brute-force versions on small generated inputs."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from supportlens.operators.current import latest_version
from supportlens.operators.graph import connected_components, hops_to_roots
from supportlens.operators.quantiles import approx_quantiles, exact_quantiles
from supportlens.operators.sequences import sessions, value_runs
from supportlens.operators.threads import thread_days, with_next_contact, with_thread_days, with_thread_gaps


def _contacts(n, seed, hot_share=0.5):
    """Made-up contacts where one thread holds about ``hot_share`` of the rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < hot_share
        merchant = "HOT" if hot else rnd.choice(["A", "B", None, "C"])
        product = "p" if hot else rnd.choice(["x", "y", None])
        day = dt.date(2024, 12, 1) + dt.timedelta(days=rnd.randrange(40))
        rows.append((i * 7 % 1009 + 1000 * (i // 1009), merchant, product, day, rnd.choice(["email", "chat", "call"])))
    return pd.DataFrame(rows, columns=["interaction_id", "merchant_code", "classification_product", "created_day", "interaction_channel"])


def _brute_next(pdf):
    out = {}
    key = pdf.fillna({"merchant_code": "\0", "classification_product": "\0"})
    for _, g in key.groupby(["merchant_code", "classification_product"]):
        g = g.sort_values(["created_day", "interaction_id"])
        ids, days, chans = list(g.interaction_id), list(g.created_day), list(g.interaction_channel)
        for k in range(len(ids)):
            out[ids[k]] = (days[k + 1], ids[k + 1], chans[k + 1]) if k + 1 < len(ids) else (None, None, None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_thread_gaps_match_brute_force_with_a_hot_thread(spark, seed):
    pdf = _contacts(600, seed)
    expected = _brute_next(pdf)
    df = spark.createDataFrame(pdf)
    got = {r["interaction_id"]: r["next_created_date"] for r in with_thread_gaps(df).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    nxt = {r["interaction_id"]: (r["next_created_date"], r["next_interaction_id"], r["next_interaction_channel"])
           for r in with_next_contact(df, ["interaction_channel"]).collect()}
    assert nxt == expected


@pytest.mark.parametrize("hot_rows,parts", [(5, 4), (0, 3), (2, 64)])
def test_next_contact_with_split_hot_days_matches_brute_force(spark, hot_rows, parts):
    pdf = _contacts(600, 4, hot_share=0.7)
    expected = _brute_next(pdf)
    df = spark.createDataFrame(pdf)
    got = with_next_contact(df, ["interaction_channel"], hot_rows=hot_rows, parts=parts)
    nxt = {r["interaction_id"]: (r["next_created_date"], r["next_interaction_id"], r["next_interaction_channel"])
           for r in got.collect()}
    assert nxt == expected


def test_thread_plan_shuffles_contacts_by_thread_and_day(spark):
    df = spark.createDataFrame(_contacts(50, 3))
    plan = with_thread_gaps(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_thread_days_look_back_over_thread_and_merchant_in_one_shuffle(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 10)]
    rows = [(1, "m", "a", day[0]), (2, "m", "a", day[0]), (3, "m", "b", day[2]), (4, "m", "a", day[2]), (5, "m", "a", day[7]),
            (6, None, "a", day[1]), (7, None, None, day[1]), (8, None, "a", day[4]), (9, "m", "a", None)]
    df = spark.createDataFrame(rows, "interaction_id long, merchant_code string, classification_product string, created_day date")
    days = thread_days(df)
    got = {r["interaction_id"]: tuple(r[4:]) for r in with_thread_days(df, days).collect()}
    # last_on_day, prior_contacts, prior_day, next_day, merchant_prior_contacts, merchant_prior_day
    assert got == {
        1: (2, 0, None, day[2], 0, None), 2: (2, 0, None, day[2], 0, None), 3: (3, 0, None, None, 2, day[0]), 4: (4, 2, day[0], day[7], 2, day[0]),
        5: (5, 3, day[2], None, 4, day[2]), 6: (6, 0, None, day[4], 0, None), 7: (7, 0, None, None, 0, None), 8: (8, 1, day[1], None, 2, day[1]),
    }
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def test_next_contact_without_hot_days_shuffles_contacts_once(spark):
    plan = with_next_contact(spark.createDataFrame(_contacts(50, 3)), [])._jdf.queryExecution().executedPlan().toString()
    # Contacts by thread and day, then one row per thread and day: counted, put in order and joined.
    assert plan.count("Exchange") <= 4


def test_latest_version_keeps_latest_load(spark):
    pdf = pd.DataFrame(
        [(1, "a", dt.datetime(2024, 1, 1)), (1, "b", dt.datetime(2024, 1, 3)), (1, "b", dt.datetime(2024, 1, 3)),
         (2, None, dt.datetime(2024, 1, 2)), (2, "c", dt.datetime(2024, 1, 1))],
        columns=["interaction_id", "v", "loaded_at"],
    )
    got = {r["interaction_id"]: r["v"] for r in latest_version(spark.createDataFrame(pdf)).collect()}
    assert got == {1: "b", 2: None}


def test_exact_quantiles_pick_rank_ceil(spark):
    rnd = random.Random(5)
    values = [float(rnd.randrange(50)) for _ in range(333)] + [None] * 7
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    (r,) = exact_quantiles(df, ["g"], "v", {"q20": 0.2, "q95": 0.95, "q50": 0.5}).collect()
    s = sorted(v for v in values if v is not None)
    n = len(s)
    assert r["measured"] == n
    assert r["q20"] == s[-(-20 * n // 100) - 1] and r["q95"] == s[-(-95 * n // 100) - 1] and r["q50"] == s[-(-n // 2) - 1]


def test_approx_quantiles_within_rank_bound(spark):
    values = [float(i) for i in range(1, 5001)]
    df = spark.createDataFrame(pd.DataFrame({"g": ["a"] * 5000, "v": values}))
    (r,) = approx_quantiles(df, ["g"], "v", {"p95": 0.95, "p50": 0.5}).collect()
    assert abs(r["p95"] - 4750) <= 50 and abs(r["p50"] - 2500) <= 50


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(260)] + [(i, i + 1) for i in range(400, 460)]
    df = spark.createDataFrame(pd.DataFrame(edges, columns=["a", "b"]))
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == _components(edges)


def test_hops_match_breadth_first_search(spark):
    edges = [(2, 1), (3, 2), (4, 3), (5, 1), (6, 5), (4, 6), (7, 8), (8, 7), (9, 7)]
    df = spark.createDataFrame(pd.DataFrame(edges, columns=["a", "b"]))
    got = {r["node"]: r["depth"] for r in hops_to_roots(df, "a", "b").collect()}
    assert got == {1: 0, 2: 1, 5: 1, 3: 2, 6: 2, 4: 3, 7: None, 8: None, 9: None}


def test_sessions_split_on_long_silence(spark):
    t = dt.datetime(2024, 12, 1, 9)
    pdf = pd.DataFrame(
        [("m", t, "a"), ("m", t + dt.timedelta(hours=70), "b"), ("m", t + dt.timedelta(hours=143), "a"),
         ("m", t + dt.timedelta(hours=216, minutes=1), "c"), ("n", t, None)],
        columns=["merchant_code", "created_at", "product"],
    )
    got = sorted((r["merchant_code"], r["events"], r["distinct_values"]) for r in
                 sessions(spark.createDataFrame(pdf), "merchant_code", "created_at", 72, "product").collect())
    # Gaps are 70 h, 73 h and 73 h 1 min: only the first two contacts share a session.
    assert got == [("m", 1, 1), ("m", 1, 1), ("m", 2, 2), ("n", 1, 0)]


def test_value_runs_match_brute_force(spark):
    rnd = random.Random(4)
    base = dt.datetime(2024, 1, 1)
    rows = [(rnd.choice(["m1", "m2"]), base + dt.timedelta(hours=rnd.randrange(2000)), i, rnd.choice(["x", "x", "y"])) for i in range(400)]
    pdf = pd.DataFrame(rows, columns=["k", "ts", "id", "v"])
    expected = []
    for k, g in pdf.sort_values(["ts", "id"]).groupby("k"):
        runs = []
        for ts, v in zip(g.ts, g.v):
            if not runs or runs[-1][1] != v:
                runs.append([ts, v, 0])
            runs[-1][2] += 1
        for i, (ts, v, n) in enumerate(runs):
            expected.append((k, v, ts, runs[i + 1][0] if i + 1 < len(runs) else None, n))
    got = [(r["k"], r["v"], r["valid_from"], r["valid_to"], r["events"]) for r in value_runs(spark.createDataFrame(pdf), "k", "ts", "id", "v").collect()]
    norm = lambda x: None if x is None or pd.isna(x) else pd.Timestamp(x).to_pydatetime()
    assert sorted((a, b, norm(c), norm(d), e) for a, b, c, d, e in got) == sorted((a, b, norm(c), norm(d), e) for a, b, c, d, e in expected)


def test_exact_quantiles_fail_loudly_when_a_bracket_misses(spark, monkeypatch):
    import supportlens.operators.quantiles as quantiles

    monkeypatch.setattr(quantiles, "BRACKET", 0.0)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 10)
    rnd = random.Random(8)
    rows = [("a", float(rnd.randrange(1000))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    with pytest.raises(Exception, match="bracket missed"):
        quantiles.exact_quantiles(df, ["g"], "v", {"q": 0.37}).collect()
