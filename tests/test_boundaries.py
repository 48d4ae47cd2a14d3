"""Limits and ages at their boundaries. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyline import schemas
from tallyline.config import DEFAULT
from tallyline.plans import exceptions


def req(log_id, card, at, amount, status="S", partner="BANK_A"):
    return (log_id, None, at.date(), at, Decimal(amount), "C1", card, partner, status, "ok", "CR")


def test_card_limits_are_exceeded_only_above_them(spark):
    base = datetime(2024, 1, 10, 8)
    rows = []
    rows += [req(f"A{i}", "K_AT_COUNT", base + timedelta(minutes=i), "10.00") for i in range(10)]
    rows += [req(f"B{i}", "K_OVER_COUNT", base + timedelta(minutes=i), "10.00") for i in range(11)]
    rows += [req("C1", "K_AT_AMOUNT", base, "150000.00"), req("C2", "K_AT_AMOUNT", base, "50000.00")]
    rows += [req("D1", "K_OVER_AMOUNT", base, "200000.01")]
    rows += [req("E1", "K_OTHER", base, "300000.00", partner="BANK_B")]
    rows += [req("F1", "K_FAILED", base, "300000.00", status="F")]
    df = spark.createDataFrame(rows, schemas.DEPOSIT_REQUESTS)
    got = {(r.card_no, r.over_count, r.over_amount)
           for r in exceptions.card_limit_breaches(df, DEFAULT).collect()}
    assert got == {("K_OVER_COUNT", True, False), ("K_OVER_AMOUNT", False, True)}


def test_pending_age_is_rounded_down_and_may_be_negative(spark):
    as_of = datetime(2024, 2, 1)
    rows = [
        req("P1", "K1", as_of - timedelta(hours=5, minutes=59), "1.00", status="P"),
        req("P2", "K1", as_of + timedelta(minutes=30), "1.00", status="P"),
        req("P3", "K1", as_of - timedelta(hours=2), "1.00", status=None),
        req("P3", "K1", as_of - timedelta(hours=1), "1.00", status="F"),   # resolved later
    ]
    df = spark.createDataFrame(rows, schemas.DEPOSIT_REQUESTS)
    got = {r.log_id: r.age_hours for r in exceptions.pending_requests_aging(df, DEFAULT).collect()}
    assert got == {"P1": 5, "P2": -1}
    assert DEFAULT.as_of_day == date(2024, 2, 1)


def test_wallet_conflicts_count_pairs_once_and_rows_each_time(spark):
    owners = spark.createDataFrame([
        ("A1", "W1"), ("A1", "W1"), ("A1", "W2"), ("A1", None),   # two wallets, four rows
        ("A2", "W3"), ("A3", "W3"),                               # one wallet, two agents
        ("A4", "W4"), ("A4", "W4"),                               # a repeat is no conflict
    ], schemas.WALLET_OWNERS)
    got = {(r.entity_type, r.entity_id, r.linked_count, r.row_count)
           for r in exceptions.wallet_owner_conflicts(owners).collect()}
    assert got == {("retailer", "A1", 2, 4), ("wallet", "W3", 2, 2)}


def test_partner_variants(spark):
    at = datetime(2024, 1, 10, 8)
    rows = [req("V1", "K1", at, "10.00", partner="bank_a"),
            req("V2", "K1", at, "5.00", partner=" BANK_B "),
            req("V3", "K1", at, "1.00", partner="BANK_A"),
            req("V4", "K1", at, "1.00", partner="BANK_D"),
            req("V5", "K1", at, "2.00", partner="bank_a")]
    df = spark.createDataFrame(rows, schemas.DEPOSIT_REQUESTS)
    got = {(r.agg_id, r.normalized, r.row_count, r.amount)
           for r in exceptions.partner_text_variants(df, DEFAULT).collect()}
    assert got == {("bank_a", "BANK_A", 2, Decimal("12.00")), (" BANK_B ", "BANK_B", 1, Decimal("5.00"))}
