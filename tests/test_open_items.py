"""Open items carried forward, one case per rule. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tallyline import schemas
from tallyline.config import ReconConfig
from tallyline.plans import exceptions

CFG = ReconConfig(start=date(2024, 1, 1), end=date(2024, 1, 5))


def at(day, hour=12):
    return datetime(2024, 1, day, hour) if day > 0 else datetime(2023, 12, 31 + day, hour)


def req(log_id, day, amount="10.00", status="S"):
    t = at(day)
    return (log_id, None, t.date(), t, Decimal(amount), "C1", "K1", "BANK_A", status, "ok", "CR")


def credit(entry, log_id, day, hour=12):
    return (entry, log_id, "W1", at(day, hour), Decimal("10.00"), "CR",
            "Wallet credit by BANK_A deposit card")


def test_open_items_by_rule(spark):
    requests = spark.createDataFrame([
        req("A", 2),                 # credited before it was logged: never open
        req("B", -1, "20.00"),       # opened before the period, credited on day 3
        req("C", 1, "30.00"),        # credited later the same day: never open at a day's end
        req("D", 2, "40.00"),        # credited on day 5 by a top-up: open days 2-4
        req("E", 4, "50.00"),        # never credited: open from day 4
        req("F", 3, "60.00", "F"),   # failed: not an item
    ], schemas.DEPOSIT_REQUESTS)
    ledger = spark.createDataFrame([
        credit(1, "A", 1), credit(2, "B", 3), credit(3, "C", 1, 18)], schemas.WALLET_LEDGER)
    topups = spark.createDataFrame([(1, "D", Decimal("40.00"), at(5))], schemas.LIMIT_TOPUPS)
    got = {r.day.day: (r.open_count, r.open_amount, r.opened_count) for r in
           exceptions.open_items_carry_forward(requests, ledger, topups, CFG).collect()}
    assert got == {
        1: (1, Decimal("20.00"), 1),
        2: (2, Decimal("60.00"), 2),
        3: (1, Decimal("40.00"), 0),
        4: (2, Decimal("90.00"), 1),
        5: (1, Decimal("50.00"), 0),
    }
