"""Claims, exposure and case files on small tables whose results were worked out by hand.
All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyline import schemas
from tallyline.config import DEFAULT
from tallyline.plans import cases, exposure, settlements

T0 = datetime(2024, 1, 10, 9, 0, 0)
D0 = date(2024, 1, 10)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
CREDIT = "Wallet credit by BANK_A deposit card"


def money(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"))


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def request(log_id, ref, at=T0, amount=100, status="S", partner="BANK_A"):
    return (log_id, ref, at.date(), at, money(amount), "C1", "K1", partner, status, "ok", "CR")


def posting(entry, log_id, at, amount, comment=CREDIT):
    return (entry, log_id, "W1", at, money(amount), "CR", comment)


def staged(spark, rows):
    full = [("f", row, f"Q{row}", card, ref, money(amount), at, None, "") for row, card, ref, amount, at in rows]
    return spark.createDataFrame(full, schemas.BANK_STAGED)


def items(spark, rows):
    return frame(spark, "bank_settlement_items", [
        (i, D0, batch, "f" if row else None, row, money(amount)) for i, (batch, row, amount) in enumerate(rows)])


def statement(spark, batches):
    return frame(spark, "bank_statement_lines", [
        (i, at.date(), at, f"CASH DEPOSIT SETTLEMENT 2024-01-10 BATCH {batch}", money(1), None)
        for i, (batch, at) in enumerate(batches)])


def test_claims_count_every_payment_of_a_deposit(spark):
    later = T0 + timedelta(milliseconds=300)
    bank = staged(spark, [
        (2, "K1", "R1", 50, T0), (3, "K1", "R1", 50, later),      # sent twice and paid twice
        (4, "K2", "R2", 70, T0),                                  # paid in two parts
        (5, None, "R3", 30, T0), (6, None, "R4", 20, later),      # two deposits of an unread card, one paid
        (7, "K3", None, 10, T0), (7, "K3", None, 10, T0),         # staged twice, paid once
        (8, "K4", "R5", 40, T0)])                                 # never paid
    paid = items(spark, [(1, 2, 50), (1, 3, 50), (1, 4, 60), (2, 4, 10), (1, 6, 20), (1, 7, 10), (1, None, 99), (1, 90, 99)])
    got = sorted(map(tuple, settlements.settlement_claims(bank, paid).collect()), key=str)
    assert got == [("K1", T0, "R1", 1, money(50), money(100), money(50)), ("K4", T0, "R5", 1, money(40), money(0), money(-40)),
                   (None, T0, "R3", 2, money(30), money(20), money(-10))]


def test_exposure_peaks_within_a_day_and_runs_on(spark):
    requests = frame(spark, "deposit_requests", [request("CDM1", "R1"), request("CDM2", "R2"), request("CDM3", "R3", partner="BANK_B")])
    ledger = frame(spark, "wallet_ledger", [
        posting(1, "CDM1", T0, 100), posting(1, "CDM1", T0, 100), posting(2, "CDM1", T0, 7, "BANK_A deposit card charge")])
    topups = frame(spark, "limit_topups", [(1, "CDM2", money(40), T0 + HOUR), (2, "CDM3", money(999), T0), (3, "UPI1", money(999), T0)])
    bank = staged(spark, [(2, "K1", "R1", 100, T0), (3, "K1", "R2", 40, T0), (4, "K1", "R3", 5, T0)])
    paid = items(spark, [(1, 2, 90), (2, 3, 40), (3, 2, 10), (1, 4, 999), (1, None, 999)])
    lines = statement(spark, [(1, T0 + 2 * HOUR), (1, T0 + 3 * HOUR), (2, T0 + 2 * DAY)])  # batch 3 is not paid
    args = (requests, ledger, topups, bank, paid, lines)
    got = sorted(map(tuple, exposure.agent_funding_exposure(*args, DEFAULT).collect()))
    assert got == [(D0, *map(money, (140, 90, 50, 140))), (D0 + DAY, *map(money, (0, 0, 50, 50))),
                   (D0 + 2 * DAY, *map(money, (0, 40, 10, 50)))]
    assert exposure.agent_funding_exposure(*[df.limit(0) for df in args], DEFAULT).collect() == []


def test_case_file_holds_each_event_once_in_order(spark):
    requests = frame(spark, "deposit_requests", [request("CDM1", "R1"), request("CDM1", "R1"), request("CDM1", "R9", T0 + HOUR, status="F"),
                                                 request("CDM2", None)])
    approvals = frame(spark, "limit_approvals", [("CDM1", "Accept", T0, T0 + 2 * HOUR, "C1", None), ("CDM1", "Reject", T0, None, "C1", None)])
    topups = frame(spark, "limit_topups", [(1, "CDM1", money(5), T0 + 3 * HOUR), (2, "UPI1", money(5), T0)])
    ledger = frame(spark, "wallet_ledger", [posting(1, "CDM1", T0 + 3 * HOUR, 100), posting(2, "AEPS1", T0, 1), posting(3, None, T0, 1)])
    bank = staged(spark, [(2, "K1", "R1", 100, T0 - HOUR), (3, "K1", None, 100, T0), (4, "K1", "R7", 100, T0)])
    paid = items(spark, [(1, 2, 60), (2, 2, 40), (1, 3, 1)])
    got = cases.deposit_case_history(requests, approvals, topups, ledger, bank, paid, statement(spark, [(1, T0 + DAY)]), DEFAULT)
    assert [tuple(r) for r in got.orderBy("log_id", "event_no").collect()] == [
        ("CDM1", 1, T0 - HOUR, "reported", "f", money(100)), ("CDM1", 2, T0, "approval", "Reject", None),
        ("CDM1", 3, T0, "logged", "S", money(100)), ("CDM1", 4, T0 + HOUR, "logged", "F", money(100)),
        ("CDM1", 5, T0 + 2 * HOUR, "approval", "Accept", None), ("CDM1", 6, T0 + 3 * HOUR, "posting", CREDIT, money(100)),
        ("CDM1", 7, T0 + 3 * HOUR, "topup", None, money(5)), ("CDM1", 8, T0 + DAY, "settled", "f", money(60)),
        ("CDM1", 9, None, "settled", "f", money(40)), ("CDM2", 1, T0, "logged", "S", money(100))]
