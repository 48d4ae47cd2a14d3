"""Approximate profiles against exact answers, and the matching and clustering
jobs against straightforward single-machine versions of the same rules."""

from __future__ import annotations

import math
from collections import defaultdict

import oracle
from tallyline.plans import jobs


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_distinct_cards_within_five_percent(spark, out_dir, odd_dir):
    con = oracle.duck(odd_dir)
    exact = {(d, p): n for d, p, n in con.execute(
        "SELECT CAST(timezone('UTC', log_date_time) AS DATE), agg_id, count(DISTINCT card_no) "
        "FROM deposit_requests WHERE agg_id IN ('BANK_A','BANK_B','BANK_C') AND card_no IS NOT NULL "
        "GROUP BY ALL").fetchall()}
    got = jobs.approx_distinct_cards_per_day(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_card_count - exact[(r.day, r.partner)]) <= 0.05 * exact[(r.day, r.partner)]


def test_amount_quantiles_within_two_percent(spark, out_dir, odd_dir):
    con = oracle.duck(odd_dir)
    by = defaultdict(list)
    for p, a in con.execute("SELECT agg_id, amount FROM deposit_requests WHERE agg_id IN "
                            "('BANK_A','BANK_B','BANK_C') AND processing_status = 'S' "
                            "AND amount IS NOT NULL").fetchall():
        by[p].append(float(a))
    got = jobs.deposit_amount_quantiles(spark, odd_dir).collect()
    assert {r.partner for r in got} == set(by)
    for r in got:
        assert r.amount_count == len(by[r.partner])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = _exact_quantile(by[r.partner], q)
            assert abs(v - exact) <= 0.02 * abs(exact)


def test_latency_quantiles_within_two_percent(spark, out_dir, odd_dir):
    lat = defaultdict(list)
    for r in jobs.credit_latency(spark, odd_dir).collect():
        lat[r.logged_at.date()].append(r.latency_seconds)
    got = jobs.approx_credit_latency_quantiles(spark, odd_dir).collect()
    assert len(got) == len(lat)
    for r in got:
        assert r.credited_requests == len(lat[r.day])
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            exact = _exact_quantile(lat[r.day], q)
            assert abs(v - exact) <= 0.02 * abs(exact) + 1e-9


def test_top_cards_cover_every_heavy_card(spark, out_dir, odd_dir):
    con = oracle.duck(odd_dir)
    counts = dict(con.execute("SELECT card_no, count(*) FROM deposit_requests WHERE agg_id = 'BANK_A' "
                              "AND processing_status = 'S' AND card_no IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.card_no: r.approx_count for r in jobs.approx_top_cards(spark, odd_dir).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(v - counts[c]) <= 0.05 * counts[c] for c, v in got.items())


def _brute_force_matching(con, staged):
    bank = con.execute("""
        WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (
                   PARTITION BY cdm_card_num, date_trunc('second', transaction_date)
                   ORDER BY transaction_date, transaction_id NULLS LAST, transaction_amount NULLS LAST,
                            request_id NULLS LAST, source_file, sheet_row) AS rn
                 FROM ({staged})) WHERE rn = 1)
        SELECT source_file, sheet_row, cdm_card_num, transaction_amount, epoch_us(transaction_date)
        FROM s WHERE transaction_id IS NULL AND cdm_card_num IS NOT NULL""".format(
        staged=staged)).fetchall()
    reqs = con.execute("""
        SELECT log_id, arg_min(card_no, log_date_time), arg_min(amount, log_date_time),
               epoch_us(min(log_date_time))
        FROM deposit_requests r
        WHERE agg_id = 'BANK_A' AND processing_status IN ('S', 'F')
          AND NOT EXISTS (SELECT 1 FROM deposit_requests x WHERE x.log_id = r.log_id AND x.ref_no IS NOT NULL)
        GROUP BY log_id""").fetchall()
    cands = []
    for lid, card, amt, lus in reqs:
        for sf, row, bcard, bamt, bus in bank:
            if card == bcard and amt == bamt and abs(lus - bus) <= 600_000_000:
                cands.append((abs(lus - bus), lid, sf, row, (lus - bus) / 1e6))
    cands.sort(key=lambda c: (c[0], c[1], c[2], c[3]))
    used_l, used_b, out = set(), set(), set()
    for _, lid, sf, row, gap in cands:
        if lid in used_l or (sf, row) in used_b:
            continue
        used_l.add(lid)
        used_b.add((sf, row))
        out.add((lid, sf, row, round(gap, 6)))
    return out


def test_clusters_equal_union_find(spark, out_dir, odd_dir):
    con = oracle.duck(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    agents = set()
    for a, c in con.execute("SELECT DISTINCT client_id, card_no FROM deposit_requests").fetchall():
        agents.add(a)
        find(("a", a))
        if c is not None:
            union(("a", a), ("c", c))
    for a, w in con.execute("SELECT DISTINCT retailer_id, ret_wallet_id FROM wallet_owners").fetchall():
        agents.add(a)
        find(("a", a))
        if w is not None:
            union(("a", a), ("w", w))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        ags = sorted(n[1] for n in nodes if n[0] == "a")
        cards = sum(1 for n in nodes if n[0] == "c")
        wallets = sum(1 for n in nodes if n[0] == "w")
        for a in ags:
            want[a] = (ags[0], len(ags), cards, wallets)
    got = {r.agent_id: (r.cluster_id, r.cluster_agents, r.cluster_cards, r.cluster_wallets)
           for r in jobs.agent_card_clusters(spark, odd_dir).collect()}
    assert got == want


def test_forecast_and_anomaly_shapes(spark, out_dir, sf001):
    f = jobs.daily_deposit_forecast(spark, sf001).collect()
    assert {r.days_ahead for r in f} == set(range(1, 8))
    assert all(r.forecast_count >= 0 and r.forecast_amount >= 0 for r in f)
    a = jobs.card_deposit_anomaly_scores(spark, sf001)
    assert a.count() == a.select("card_no", "day").distinct().count()
    assert a.where("score < 0").count() == 0


def test_forecast_held_out_week(spark, out_dir):
    """Fit on history before 2024-01-25, forecast the next seven days, and
    compare with what happened: close to the actual counts and no worse than
    the plain daily mean by more than a small margin."""
    from datetime import date, datetime, timezone

    from pyspark.sql import functions as F

    from tallyline import session
    from tallyline.config import DEFAULT
    from tallyline.plans import analytics
    from tallyline.sources.tables import Tables

    from conftest import data_root
    session.prepare(spark)
    t = Tables(spark, str(data_root() / "sf0.01"))
    cut = datetime(2024, 1, 25, tzinfo=timezone.utc)
    train = t.requests.where(F.col("log_date_time") < F.lit(cut))
    forecast = {(r.partner, r.day): r.forecast_count
                for r in analytics.daily_deposit_forecast(train, DEFAULT).collect()}
    actual = {(r.agg_id, r.d): r.n for r in (
        t.requests.where((F.col("processing_status") == "S")
                         & F.col("agg_id").isin(*DEFAULT.partners))
        .groupBy("agg_id", F.to_date("log_date_time").alias("d")).agg(F.count("*").alias("n"))
        .collect())}
    for p in DEFAULT.partners:
        history = [v for (q, d), v in actual.items() if q == p and d < date(2024, 1, 25)]
        mean = sum(history) / len(history)
        days = [d for (q, d) in forecast if q == p]
        assert len(days) == 7
        err = sum(abs(forecast[(p, d)] - actual[(p, d)]) / actual[(p, d)] for d in days) / 7
        base = sum(abs(mean - actual[(p, d)]) / actual[(p, d)] for d in days) / 7
        assert err <= 0.25
        assert err <= 1.5 * base + 0.03


def test_anomaly_scores_equal_pandas(spark, out_dir, sf001):
    """Recomputes every card-day score from the raw rows with pandas."""
    import pandas as pd

    con = oracle.duck(sf001)
    raw = con.execute("""
        SELECT card_no, CAST(timezone('UTC', log_date_time) AS DATE) AS day,
               count(*) FILTER (WHERE processing_status = 'S') AS n,
               coalesce(SUM(amount) FILTER (WHERE processing_status = 'S'), 0) AS amount
        FROM deposit_requests WHERE agg_id = 'BANK_A' AND card_no IS NOT NULL
        GROUP BY ALL ORDER BY card_no, day""").df()
    raw["day"] = pd.to_datetime(raw["day"]).dt.date
    raw["amount"] = raw["amount"].astype(float)
    raw["own_mean"] = raw.groupby("card_no")["amount"].transform(
        lambda s: s.shift(1).expanding().mean())
    raw["own_std"] = raw.groupby("card_no")["amount"].transform(
        lambda s: s.shift(1).expanding().std(ddof=1))
    raw.loc[raw.groupby("card_no").cumcount() < 5, "own_std"] = float("nan")  # too short a history
    raw["own_std"] = raw["own_std"].where(raw["own_std"].isna(), raw[["own_std"]].assign(
        share=raw["own_mean"] / 4, least=1.0).max(axis=1))
    peer = raw.groupby("day")["amount"].agg(["mean", "std"]).rename(
        columns={"mean": "peer_mean", "std": "peer_std"})
    raw = raw.join(peer, on="day")

    def z(a, m, s):
        return (a - m) / s if pd.notna(s) and s > 0 else 0.0

    want = {(r.card_no, r.day): (z(r.amount, r.own_mean, r.own_std),
                                 z(r.amount, r.peer_mean, r.peer_std))
            for r in raw.itertuples()}
    got = {(r.card_no, r.day): (r.z_own, r.z_peer)
           for r in jobs.card_deposit_anomaly_scores(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (zo, zp) in want.items():
        assert abs(got[k][0] - zo) < 1e-6 and abs(got[k][1] - zp) < 1e-6, k


def test_forecast_passes_over_days_still_coming_in(spark):
    """Both partners are forecast from the last complete day, near their usual level."""
    from datetime import date, datetime
    from decimal import Decimal

    from tallyline.config import DEFAULT
    from tallyline.plans import analytics

    rows = [(p, datetime(2024, 1, d, 12), "S", Decimal(100)) for p, usual in (("BANK_A", 40), ("BANK_B", 10))
            for d in range(1, 22) for _ in range(usual)]
    rows += [("BANK_A", datetime(2024, 1, 22, 1), "S", Decimal(100))] * 3  # the log ends early that day
    log = spark.createDataFrame(rows, "agg_id string, log_date_time timestamp, processing_status string, amount decimal(18,2)")
    out = analytics.daily_deposit_forecast(log, DEFAULT).collect()
    assert {r.day for r in out} == {date(2024, 1, d) for d in range(22, 29)}
    assert all(abs(r.forecast_count - {"BANK_A": 40, "BANK_B": 10}[r.partner]) < 0.5 for r in out)
