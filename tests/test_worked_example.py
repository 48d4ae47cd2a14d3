"""A small reconciliation worked out by hand, and one variant per tricky rule.

All rows here are made up for the test. Times are on 2024-01-22 (UTC) unless
a variant moves them.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.config import ReconConfig
from tallyline.plans import reports

DAY = date(2024, 1, 22)
CFG = ReconConfig(partner="BANK_A", credit_comment_template="recharge",
                  charge_comment_template="fee", reversal_comment_template="fee reversal",
                  label="Bank A card", day=DAY, start=DAY, end=DAY)
FILE = "mis/2024/01/23/CASH DEPOSIT MIS/DEPOSIT_MIS_20240122_000.xlsx"


def t(hh, mm, ss=0, ms=0, day=22):
    return datetime(2024, 1, day, hh, mm, ss, ms * 1000)


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.01")) if x is not None else None


REQUESTS = [
    ("CDM1", "R1", t(9, 0), 100, "C1", "K1", "BANK_A", "S", "ok"),
    ("CDM2", "R2", t(10, 0), 200, "C1", "K1", "BANK_A", "S", "ok"),
    ("CDM3", "R3", t(11, 0), 150, "C2", "K2", "BANK_A", "F", "declined"),
    ("CDM4", "R4", t(12, 0), 500, "C2", "K3", "BANK_A", "S", "ok"),
    ("CDM5", "R5", t(13, 0), 120, "C1", "K1", "BANK_A", "P", None),
    ("CDM6", "R6", t(14, 0), 70, "C2", "K2", "BANK_B", "S", "ok"),
]
LEDGER = [
    (1, "CDM1", "W1", t(9, 1), 100, "CR", "recharge"),
    (2, "CDM1", "W1", t(9, 1), 2.50, "DR", "fee"),
    (3, "CDM4", "W2", t(12, 1), 490, "CR", "recharge"),
    (4, "CDM8", "W2", t(15, 0), 50, "CR", "recharge"),
    (5, "CDM9", "W?", t(16, 0), 30, "CR", "recharge"),
]
APPROVALS = [
    ("CDM2", "Accept", t(10, 5), t(10, 6), "C1", "limit top-up"),
    ("CDM2", "Accept", t(10, 5), t(10, 6), "C1", "limit top-up"),
    ("CDM3", "Reject", t(11, 5), None, "C2", "limit top-up"),
    ("CDM5", "Accept", t(13, 5), t(13, 6), "C1", "limit top-up"),
    ("CDM6", "Accept", t(14, 5), t(14, 6), "C2", "limit top-up"),
]
TOPUPS = [(1, "CDM2", 200, t(10, 6)), (2, "CDM3", 150, t(11, 6)), (3, "CDM6", 70, t(14, 6))]
BANK = [
    (2, "Q1", "K1", "R1", 100, t(9, 0, 0, 0)),
    (3, "Q1", "K1", "R1", 100, t(9, 0, 0, 250)),
    (4, "Q2", "K1", "R2", 200, t(10, 0)),
    (5, "Q3", "K2", "R3", 150, t(11, 0)),
    (6, "Q4", "K3", "R4", 500, t(12, 0)),
    (7, "Q7", "K4", "R7", 25, t(17, 0)),
]


class World:
    def __init__(self, spark, requests=REQUESTS, ledger=LEDGER, approvals=APPROVALS,
                 topups=TOPUPS, bank=BANK):
        self.requests = spark.createDataFrame(
            [(i, r, x.date(), x, D(a), c, k, g, s, d, "CR") for i, r, x, a, c, k, g, s, d in requests],
            schemas.DEPOSIT_REQUESTS)
        self.owners = spark.createDataFrame([("C1", "W1"), ("C2", "W2")], schemas.WALLET_OWNERS)
        self.ledger = spark.createDataFrame(
            [(e, u, w, x, D(a), tt, c) for e, u, w, x, a, tt, c in ledger], schemas.WALLET_LEDGER)
        self.approvals = spark.createDataFrame(approvals, schemas.LIMIT_APPROVALS)
        self.topups = spark.createDataFrame([(i, s, D(a), x) for i, s, a, x in topups],
                                            schemas.LIMIT_TOPUPS)
        self.bank = spark.createDataFrame(
            [(FILE, row, q, k, tid, D(a), x, None, None) for row, q, k, tid, a, x in bank],
            schemas.BANK_STAGED)

    def recon(self):
        return reports.transaction_recon(self.requests, self.ledger, self.owners, self.approvals,
                                         self.topups, self.bank, CFG, DAY, DAY)

    def tracker(self):
        return reports.daily_tracker(self.requests, self.ledger, self.approvals, self.topups,
                                     self.bank, CFG, DAY)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_transaction_recon(spark):
    got = rows(World(spark).recon(), "log_id", "bank_transaction_id", "topup_status",
               "request_amount", "ledger_amount", "topup_amount", "bank_amount", "diff_ledger",
               "diff_topup", "diff_bank")
    want = sorted([
        ("CDM1", "R1", None, D(100), D(100), D(0), D(100), D(0), D(100), D(0)),
        ("CDM2", "R2", "Accept", D(200), D(0), D(200), D(200), D(200), D(0), D(0)),
        ("CDM3", "R3", None, D(150), D(0), D(0), D(150), D(150), D(150), D(0)),
        ("CDM4", "R4", None, D(500), D(490), D(0), D(500), D(10), D(500), D(0)),
        ("CDM5", None, None, D(120), D(0), D(0), D(0), D(120), D(120), D(120)),
        (None, None, None, None, D(50), D(0), D(0), D(-50), D(0), D(0)),
    ], key=repr)
    assert got == want
    typed = rows(World(spark).recon().where("trans_type IS NOT NULL"), "log_id", "trans_type",
                 "topup_reason")
    assert typed == [("CDM2", "CR", "BANK_A")]


def test_daily_reports(spark):
    w = World(spark)
    assert rows(reports.card_limits_report(w.requests, CFG, DAY), "*") == [
        ("CDM", "Bank A card", "CDM1", D(100), "CDM4", D(500), 3, D(500))]
    assert rows(reports.ledger_summary(w.ledger, CFG, DAY), "*") == sorted(
        [(DAY, "recharge", "CR", D(670)), (DAY, "fee", "DR", D(2.5))], key=repr)
    assert rows(reports.topup_summary(w.approvals, w.topups, w.requests, CFG, DAY), "*") == [
        (D(200), "Accept", "BANK_A")]
    assert rows(reports.request_summary(w.requests, CFG, DAY), "*") == sorted(
        [(DAY, D(800), "BANK_A", "S", "ok"), (DAY, D(150), "BANK_A", "F", "declined"),
         (DAY, D(120), "BANK_A", "P", None)], key=repr)
    assert rows(reports.bank_summary(w.bank, DAY), "*") == [(D(975), DAY)]
    assert rows(w.tracker(), "*") == [
        (DAY, 5, D(800), D(150), D(950), D(670), D(270), D(940), D(975), D(-140), D(-25))]


def test_same_second_bank_rows_collapse(spark):
    w = World(spark, bank=BANK + [(8, "Q9", "K1", "X2", 999, t(10, 0, 0, 500))])
    assert rows(reports.bank_summary(w.bank, DAY), "amount") == [(D(975),)]


def test_second_posting_repeats_the_request(spark):
    w = World(spark, ledger=LEDGER + [(6, "CDM4", "W2", t(12, 30), 10, "CR", "recharge")])
    got = rows(w.recon().where("log_id = 'CDM4'"), "diff_ledger")
    assert got == sorted([(D(10),), (D(490),)], key=repr)


def test_reapproval_multiplies_the_topup(spark):
    w = World(spark, approvals=APPROVALS + [("CDM2", "Accept", t(10, 5), t(11, 0), "C1",
                                             "limit top-up")])
    assert w.recon().where("log_id = 'CDM2'").count() == 2
    assert rows(reports.topup_summary(w.approvals, w.topups, w.requests, CFG, DAY),
                "amount") == [(D(400),)]
    assert rows(w.tracker(), "topup_amount") == [(D(470),)]


def test_repeated_request_row_multiplies_the_topup(spark):
    w = World(spark, requests=REQUESTS + [REQUESTS[1]])
    got = rows(w.recon().where("log_id = 'CDM2'"), "request_amount", "topup_amount")
    assert got == [(D(400), D(400))]


def test_limits_empty_when_failed_request_holds_the_minimum(spark):
    changed = [r if r[0] != "CDM3" else r[:3] + (10,) + r[4:] for r in REQUESTS]
    w = World(spark, requests=changed)
    assert reports.card_limits_report(w.requests, CFG, DAY).count() == 0


def test_minimum_tie_takes_the_smallest_id(spark):
    changed = [r if r[0] != "CDM2" else r[:3] + (100,) + r[4:] for r in REQUESTS]
    w = World(spark, requests=changed)
    assert rows(reports.card_limits_report(w.requests, CFG, DAY), "min_log_id") == [("CDM1",)]


def test_no_partner_requests(spark):
    w = World(spark, requests=[r for r in REQUESTS if r[6] != "BANK_A"])
    assert w.tracker().count() == 0
    got = rows(w.recon(), "log_id", "ledger_amount")
    assert got == sorted([(None, D(100)), (None, D(490)), (None, D(50))], key=repr)


def test_no_failed_requests(spark):
    w = World(spark, requests=[r for r in REQUESTS if r[0] != "CDM3"])
    assert rows(w.tracker(), "failed_amount", "net_request_amount") == [(None, D(800))]


def test_posting_on_the_next_day(spark):
    moved = [e if e[1] != "CDM4" else e[:3] + (t(12, 1, day=23),) + e[4:] for e in LEDGER]
    w = World(spark, ledger=moved)
    assert rows(w.tracker(), "ledger_amount", "diff_credited") == [(D(180), D(350))]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    w = World(spark)
    w.requests = w.requests.repartition(partitions)
    w.bank = w.bank.repartition(partitions, F.col("sheet_row"))
    assert rows(w.tracker(), "*") == [
        (DAY, 5, D(800), D(150), D(950), D(670), D(270), D(940), D(975), D(-140), D(-25))]
