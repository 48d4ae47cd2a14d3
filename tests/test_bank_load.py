"""Reading bank cells: amounts, deposit times, file dates, and file ingest.

Every bank row and workbook here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyline import schemas
from tallyline.plans import daily
from tallyline.sinks import tables
from tallyline.sources import bank_mis
from xlsx_writer import write_xlsx

HEADER = ["request_id", "cdm_card_num", "transaction_id", "transaction_amount",
          "transaction_date", "fncl_posted_date", "time_of_deposit"]
FILE = "mis/2024/01/23/CASH DEPOSIT MIS/DEPOSIT_MIS_20240122_000.xlsx"


def conformed(spark, cells):
    rows = [(FILE, i + 2, *c) for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, schemas.BANK_MIS_ROWS)
    return [r.asDict() for r in bank_mis.conform(df).orderBy("sheet_row").collect()]


def cell_row(amount="100", when="2024-01-22 10:00:00", rid=" Q1 ", card="K1", tid=" R1 ",
             posted="2024-01-23", tod="10:00:00"):
    return (rid, card, tid, amount, when, posted, tod)


def test_amount_layouts(spark):
    got = conformed(spark, [cell_row(a) for a in
                            ["1500.00", "1,500.00", "1500", " 1,500 ", "NA", "", None, "1.5e3",
                             "-20.50"]])
    assert [r["transaction_amount"] for r in got] == [
        Decimal("1500.00"), Decimal("1500.00"), Decimal("1500.00"), Decimal("1500.00"),
        None, None, None, None, Decimal("-20.50")]
    assert [r["bad_amount"] for r in got] == [False] * 4 + [True] * 4 + [False]


def test_deposit_time_layouts(spark):
    got = conformed(spark, [cell_row(when=w) for w in [
        "2024-01-22 10:15:30", "2024-01-22 10:15:30.250", "22-01-2024 10:15:30",
        "45313.4274305556", "##########", "", "2024-02-30 10:00:00", "2024/01/22 10:15:30"]])
    when = [r["transaction_date"] for r in got]
    assert when[:3] == [datetime(2024, 1, 22, 10, 15, 30), datetime(2024, 1, 22, 10, 15, 30, 250000),
                        datetime(2024, 1, 22, 10, 15, 30)]
    # 45313 days after 1899-12-30 is 2024-01-22; the fraction is 10:15:30, to the millisecond
    assert when[3] == datetime(2024, 1, 22, 10, 15, 30)
    assert when[4:] == [None] * 4


def test_identifiers_are_trimmed_and_blank_is_null(spark):
    got = conformed(spark, [cell_row(rid="  ", card="", tid=" 000123 ", tod=""),
                            cell_row(posted="")])
    assert (got[0]["request_id"], got[0]["cdm_card_num"], got[0]["transaction_id"],
            got[0]["time_of_deposit"]) == (None, None, "000123", None)
    assert got[0]["fncl_posted_date"] == datetime(2024, 1, 23)
    assert got[1]["fncl_posted_date"] is None


def test_file_dates(spark):
    df = spark.createDataFrame([(p,) for p in [
        FILE, "mis/2024/01/01/X/DEPOSIT_MIS_20231231_003.xlsx", "no/date/here.xlsx"]], "p string")
    from tallyline.functions import columns as C
    got = df.select(C.file_business_date("p"), C.file_folder_date("p")).collect()
    assert [tuple(r) for r in got] == [(date(2024, 1, 22), date(2024, 1, 23)),
                                       (date(2023, 12, 31), date(2024, 1, 1)), (None, None)]


def _drop(root, day_folder, name, rows, **kw):
    folder = os.path.join(root, "mis", day_folder, "CASH DEPOSIT MIS")
    os.makedirs(folder, exist_ok=True)
    write_xlsx(os.path.join(folder, name), rows, **kw)


def test_workbook_cells(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    header = {1: HEADER}
    _drop(root, "2024/01/23", "DEPOSIT_MIS_20240122_000.xlsx", {**header,
          2: [("s", 0), ("s", 1), "R1", ("n", "1500"), "2024-01-22 10:00:00", "2024-01-23", "10:00:00"],
          3: ["Q2", "K2", "000123", ("n", "250.5"), ("d", "45313.4274305556"), None, "10:15:30"],
          5: ["Q3", None, ("n", "123"), "2,000.00", "22-01-2024 11:00:00", "", "11:00:00"]},
          shared=["Q1", "K1"], second_sheet=True)
    _drop(root, "2024/01/23", "DEPOSIT_MIS_20240122_001.xlsx", {**header,
          2: ["Q4", "K4", "R4", "10", ("d", "43851.4274305556"), "", ""]}, date1904=True)
    _drop(root, "2024/01/22", "DEPOSIT_MIS_20240121_000.xlsx", {**header,
          2: ["Q5", "K5", "R5", "10", "2024-01-21 09:00:00", "", ""]})
    staged = daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir)
    got = {(r.source_file.rsplit("/", 1)[-1], r.sheet_row): r for r in staged.collect()}
    assert sorted(got) == [("DEPOSIT_MIS_20240122_000.xlsx", 2), ("DEPOSIT_MIS_20240122_000.xlsx", 3),
                           ("DEPOSIT_MIS_20240122_000.xlsx", 5), ("DEPOSIT_MIS_20240122_001.xlsx", 2)]
    a = got[("DEPOSIT_MIS_20240122_000.xlsx", 2)]
    assert (a.request_id, a.cdm_card_num, a.transaction_amount) == ("Q1", "K1", Decimal("1500.00"))
    b = got[("DEPOSIT_MIS_20240122_000.xlsx", 3)]
    assert b.transaction_id == "000123"
    assert b.transaction_date == datetime(2024, 1, 22, 10, 15, 30)
    assert b.fncl_posted_date is None
    c = got[("DEPOSIT_MIS_20240122_000.xlsx", 5)]
    assert (c.cdm_card_num, c.transaction_id, c.transaction_amount) == (None, "123",
                                                                         Decimal("2000.00"))
    # the same serial day read in the 1904 system
    d = got[("DEPOSIT_MIS_20240122_001.xlsx", 2)]
    assert d.transaction_date == datetime(2024, 1, 22, 10, 15, 30)


def test_header_only_workbook_gives_no_rows(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    _drop(root, "2024/01/23", "DEPOSIT_MIS_20240122_000.xlsx", {1: HEADER}, second_sheet=True)
    assert daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir).count() == 0


def test_unreadable_rows_are_quarantined(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    _drop(root, "2024/01/23", "DEPOSIT_MIS_20240122_000.xlsx", {1: HEADER,
          2: ["Q1", "K1", "R1", "NA", "2024-01-22 10:00:00", "", ""],
          3: ["Q2", "K1", "R2", "10", "##########", "", ""],
          4: ["Q3", "K1", "R3", "10", "2024-01-22 10:00:00", "", ""]})
    staged = daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir)
    assert [r.sheet_row for r in staged.collect()] == [4]
    q = tables.stored(spark, f"{out_dir}/{daily.QUARANTINE}").orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.bad_amount, r.bad_date) for r in q] == [(2, True, False),
                                                                   (3, False, True)]


def test_corrupt_workbook_fails_naming_the_file(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "mis", "2024/01/23", "CASH DEPOSIT MIS")
    os.makedirs(folder)
    with open(os.path.join(folder, "DEPOSIT_MIS_20240122_000.xlsx"), "wb") as fh:
        fh.write(b"this is not a zip archive")  # deliberately damaged file for the test
    with pytest.raises(Exception, match="DEPOSIT_MIS_20240122_000.xlsx"):
        daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir)


def test_no_file_for_the_day_fails_and_keeps_staging(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    _drop(root, "2024/01/23", "DEPOSIT_MIS_20240122_000.xlsx", {1: HEADER,
          2: ["Q1", "K1", "R1", "10", "2024-01-22 10:00:00", "", ""]})
    daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir)
    with pytest.raises(Exception, match="(?i)path does not exist|PATH_NOT_FOUND"):
        daily.load_bank_drop(spark, root, date(2024, 1, 25), out_dir)
    assert tables.stored(spark, f"{out_dir}/{daily.STAGING}").count() == 1


def test_table_load_without_file_for_the_day(spark, out_dir):
    rows = spark.createDataFrame([(FILE, 2, *cell_row())], schemas.BANK_MIS_ROWS)
    with pytest.raises(daily.NoBankFileError):
        daily.load_bank_day(rows, date(2024, 1, 25), out_dir)


def test_csv_files(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "mis", "2024/01/23", "CASH DEPOSIT MIS")
    os.makedirs(folder)
    with open(os.path.join(folder, "DEPOSIT_MIS_20240122_000.csv"), "w") as fh:
        fh.write(",".join(HEADER) + "\n")
        fh.write('Q1,K1,R1,"1,500.00",2024-01-22 10:00:00,2024-01-23,10:00:00\n')
        fh.write("Q2,,R2,NA,2024-01-22 10:00:00,,\n")
        fh.write("Q3,K3,R3,25,22-01-2024 11:00:00,,11:00:00\n")
    staged = daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir, fmt="csv")
    got = sorted((r.source_file, r.sheet_row, r.transaction_amount) for r in staged.collect())
    name = "mis/2024/01/23/CASH DEPOSIT MIS/DEPOSIT_MIS_20240122_000.xlsx"
    assert got == [(name, 2, Decimal("1500.00")), (name, 4, Decimal("25.00"))]


def test_strict_load_fails_naming_the_file_and_keeps_staging(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-")
    _drop(root, "2024/01/23", "DEPOSIT_MIS_20240122_000.xlsx", {1: HEADER,
          2: ["Q1", "K1", "R1", "10", "2024-01-22 10:00:00", "", ""]})
    daily.load_bank_drop(spark, root, date(2024, 1, 22), out_dir, strict=True)
    _drop(root, "2024/01/24", "DEPOSIT_MIS_20240123_000.xlsx", {1: HEADER,
          2: ["Q2", "K1", "R2", "NA", "2024-01-23 10:00:00", "", ""]})
    with pytest.raises(daily.UnreadableBankRowsError, match="DEPOSIT_MIS_20240123_000.xlsx"):
        daily.load_bank_drop(spark, root, date(2024, 1, 23), out_dir, strict=True)
    assert [r.request_id for r in tables.stored(spark, f"{out_dir}/{daily.STAGING}").collect()] == ["Q1"]
