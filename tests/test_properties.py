"""Properties of deduplication and aggregation over generated bank rows.

The rows are generated for the test: a few cards, seconds and amounts, so
that collisions, NULL cards and repeated rows are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline import schemas
from tallyline.operators import dedup
from tallyline.plans import reports

FILE = "mis/2024/01/23/CASH DEPOSIT MIS/DEPOSIT_MIS_20240122_000.xlsx"
BASE = datetime(2024, 1, 22, 10, 0, 0)

row = st.tuples(st.sampled_from(["K1", "K2", None]), st.integers(0, 3), st.integers(0, 999),
                st.sampled_from(["R1", "R2", None]), st.sampled_from([10, 20, 35]))


def _staged(spark, rows):
    data = [(FILE, i + 2, f"Q{i}", card, tid, Decimal(amt), BASE + timedelta(seconds=s,
                                                                               milliseconds=ms),
             None, None) for i, (card, s, ms, tid, amt) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.BANK_STAGED)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_dedup_is_idempotent_and_one_per_key(spark, rows):
    staged = _staged(spark, rows)
    once = dedup.dedup_second(staged)
    cols = staged.columns
    twice = dedup.dedup_second(once.select(*cols))
    assert _rows(once.select(*cols)) == _rows(twice.select(*cols))
    keys = {(card, s) for card, s, _, _, _ in rows}
    assert once.count() == len(keys)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.integers(1, 5))
def test_bank_total_ignores_row_order_and_partitioning(spark, rows, parts):
    staged = _staged(spark, rows)
    a = _rows(reports.bank_summary(staged, BASE.date()))
    b = _rows(reports.bank_summary(staged.repartition(parts).sortWithinPartitions("sheet_row"),
                                   BASE.date()))
    assert a == b


def test_tracker_agrees_with_the_summaries(spark, out_dir, odd_dir):
    """Whenever the tracker has a day, its bank amount is that day's bank
    summary and its ledger amount the credit rows of the ledger summary."""
    from tallyline.config import DEFAULT
    from tallyline.plans import jobs

    tracker = {r.day: r for r in jobs.tracker_backfill(spark, odd_dir).collect()}
    bank = {r.day: r.amount for r in jobs.bank_summary_all_days(spark, odd_dir).collect()}
    ledger = {r.day: r.amount for r in jobs.ledger_summary_all_days(spark, odd_dir).collect()
              if r.comments == DEFAULT.credit_comment()}
    assert tracker
    for day, r in tracker.items():
        assert r.bank_amount == bank.get(day, Decimal("0.00"))
        assert r.ledger_amount == sum((v for d, v in ledger.items() if d == day), Decimal("0.00"))


def test_detail_report_ignores_shuffle_partitions(spark, out_dir, sf001):
    from tallyline.config import DEFAULT
    from tallyline.plans import reports
    from tallyline.sources import bank_mis
    from tallyline.sources.tables import Tables

    t = Tables(spark, sf001)
    bank = bank_mis.stage_rows(t.bank_rows)
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        df = reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                       bank, DEFAULT)
        results.append(_rows(df))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]
