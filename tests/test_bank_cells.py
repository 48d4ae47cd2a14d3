"""Bank cells as workbooks really hold them: white space of all kinds, long ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.plans import bank_store
from tallyline.sources import bank_mis


def test_white_space_of_any_kind_is_trimmed(spark):
    row = spark.createDataFrame([("1500\t", "\n ID7\u00a0", "2024-01-02 10:00:00\r\n", "\t ")], "a string, b string, t string, e string")
    got = row.select(C.parse_amount("a"), C.blank_to_null("b"), C.parse_deposit_time("t").cast("string"),
                     C.blank_to_null("e")).first()
    assert tuple(got) == (Decimal("1500.00"), "ID7", "2024-01-02 10:00:00", None)


def test_merge_sets_unreadable_rows_aside_and_tells_paths_apart(spark, out_dir):
    # two made-up files whose names differ only in a character that folders cannot hold
    cells = lambda path, amount: (path, 2, "R1", "C1", "T1", amount, "2024-01-02 10:00:00", "", "10:00:00")
    schema = ("source_file string, sheet_row int, request_id string, cdm_card_num string, transaction_id string, "
              "transaction_amount string, transaction_date string, fncl_posted_date string, time_of_deposit string")
    load = lambda *rows: bank_store.take_in(spark.createDataFrame(rows, schema), f"{out_dir}/bank_files")
    load(cells("a b.xlsx", "10"), cells("a?b.xlsx", "20"))
    stored = load(cells("a b.xlsx", "NA"))
    assert [r.transaction_amount for r in bank_mis.staged(stored).collect()] == [Decimal("20.00")]
    assert [r.source_file for r in bank_mis.quarantined(stored).collect()] == ["a b.xlsx"]
