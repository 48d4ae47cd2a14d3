"""Credit matching at the edges of its 48-hour window. All rows are made up
for the test."""

from __future__ import annotations

import os
import tempfile
import threading
import time
from datetime import datetime, timedelta
from decimal import Decimal

from tallyline import schemas
from tallyline.streaming import jobs as streams

T0 = datetime(2024, 1, 10, 9, 0, 0)


def _request(log_id, at, status="S", partner="BANK_A"):
    return (log_id, "R" + log_id, at.date(), at, Decimal("100.00"), "C1", "K1", partner, status,
            "ok", "CR")


def _credit(entry, log_id, at, amount="100.00", comment="Wallet credit by BANK_A deposit card"):
    return (entry, log_id, "W1", at, Decimal(amount), "CR", comment)


def test_credit_window_edges(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    requests = [
        _request("CDM1", T0),
        _request("CDM1", T0 + timedelta(hours=1)),       # re-logged later: the first time counts
        _request("CDM2", T0),
        _request("CDM3", T0, status="F"),                # failed: not matched
        _request("CDM4", T0, partner="BANK_B"),          # other partner: not matched
    ]
    ledger = [
        _credit(1, "CDM1", T0 + timedelta(hours=47)),    # inside the window
        _credit(1, "CDM1", T0 + timedelta(hours=47)),    # loaded twice: counts once
        _credit(2, "CDM1", T0 + timedelta(hours=49)),    # after the window
        _credit(3, "CDM2", T0 - timedelta(minutes=5)),   # before the request: not matched
        _credit(4, "CDM2", T0 + timedelta(hours=48)),    # exactly at the end: matched
        _credit(5, "CDM2", T0 + timedelta(hours=1), comment="BANK_A deposit card charge"),
        _credit(6, "CDM3", T0 + timedelta(hours=1)),
    ]
    spark.createDataFrame(requests, schemas.DEPOSIT_REQUESTS).write.parquet(
        os.path.join(root, "deposit_requests.parquet"))
    spark.createDataFrame(ledger, schemas.WALLET_LEDGER).write.parquet(
        os.path.join(root, "wallet_ledger.parquet"))
    result = streams.stream_credit_matching(spark, root)
    got = sorted(tuple(r) for r in result.collect())
    assert got == [("CDM1", T0, 1, Decimal("100.00")), ("CDM2", T0, 1, Decimal("100.00"))]
    # all that is known of a request meets in one shuffle
    assert result._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def _arrive(spark, root, table, schema, *files):
    """Writes each list of rows as one file, older files first."""
    for number, rows in enumerate(files):
        folder = os.path.join(root, f"{table}.parquet")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.path.getmtime(path) > 1_700_001_000:
                os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_a_ledger_that_runs_ahead_loses_no_request(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    days = [T0 + timedelta(days=4 * i) for i in range(6)]
    _arrive(spark, root, "deposit_requests", schemas.DEPOSIT_REQUESTS, *[[_request(f"CDM{i}", t)] for i, t in enumerate(days)])
    _arrive(spark, root, "wallet_ledger", schemas.WALLET_LEDGER,
            [_credit(i, f"CDM{i}", t + timedelta(hours=1)) for i, t in enumerate(days)])
    got = sorted(tuple(r) for r in streams.stream_credit_matching(spark, root, max_files_per_trigger=1).collect())
    assert got == [(f"CDM{i}", t, 1, Decimal("100.00")) for i, t in enumerate(days)]


def test_a_request_logged_again_keeps_its_first_window(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    later = [T0 + timedelta(days=d) for d in (0, 10, 20)]
    _arrive(spark, root, "deposit_requests", schemas.DEPOSIT_REQUESTS,
            [_request("CDM1", T0)], [_request("CDM2", later[1])], [_request("CDM1", later[2])])
    _arrive(spark, root, "wallet_ledger", schemas.WALLET_LEDGER,
            [_credit(1, "CDM1", T0 + timedelta(hours=1))], [_credit(2, "CDM9", later[1])], [_credit(3, "CDM1", later[2])])
    want = [("CDM1", T0, 1, Decimal("100.00")), ("CDM2", later[1], 0, Decimal("0.00"))]
    for _ in range(2):  # the second call restarts from the checkpoints
        got = streams.stream_credit_matching(spark, root, max_files_per_trigger=1).collect()
        assert sorted(tuple(r) for r in got) == want


def test_a_resent_bank_row_three_days_late_still_counts(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    row = lambda i, at: ("f", i, "R", f"K{i}", "T", "10", f"{at:%Y-%m-%d %H:%M:%S}", "", "")
    newest = T0 + timedelta(days=3)
    _arrive(spark, root, "bank_mis_rows", schemas.BANK_MIS_ROWS, [row(1, newest)], [row(2, newest)], [row(3, T0), row(4, newest)])
    got = streams.stream_bank_dedup(spark, root, max_files_per_trigger=1).collect()
    assert sorted(r.cdm_card_num for r in got) == ["K1", "K2", "K3", "K4"]


def test_streams_that_land_together_share_a_recompute():
    calls, started, go_on = [], threading.Event(), threading.Event()

    def recompute(days):
        calls.append(days)
        started.set()
        assert go_on.wait(30)

    turns = streams.TakingTurns(recompute)
    landing = [threading.Thread(target=turns.call, args=([1, 2],))]
    landing[0].start()
    assert started.wait(30)
    landing += [threading.Thread(target=turns.call, args=([day],)) for day in (2, 3, 4)]
    for thread in landing[1:]:
        thread.start()
    until = time.time() + 30
    while turns.waiting != {2, 3, 4} and time.time() < until:
        time.sleep(0.01)
    go_on.set()
    for thread in landing:
        thread.join(30)
    assert calls == [[1, 2], [2, 3, 4]]


def test_days_of_a_failed_recompute_wait_for_the_next():
    calls = []

    def recompute(days):
        calls.append(days)
        if len(calls) == 1:
            raise OSError("storage is away")

    turns = streams.TakingTurns(recompute)
    try:
        turns.call([1])
    except OSError:
        pass
    turns.call([2])
    assert calls == [[1], [1, 2]]
