"""The daily reconciliation run: load the day's bank file, write all seven reports.

Tables are written under one output folder and replaced together once all of them are
complete, so running a day twice gives the same tables, a failed run changes none, and a
report that is empty on the day leaves an empty table rather than the previous day's rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline import session
from tallyline.config import ReconConfig
from tallyline.plans import reports
from tallyline.sinks import tables as sinks
from tallyline.sources import bank_mis, workbook
from tallyline.sources.tables import Tables

# Report table names under the output folder.
STAGING = "bank_staging"
QUARANTINE = "bank_quarantine"
DETAIL = "recon_detail"
CARD_LIMITS = "card_limits"
LEDGER_SUMMARY = "ledger_summary"
TOPUP_SUMMARY = "topup_summary"
REQUEST_SUMMARY = "request_summary"
BANK_SUMMARY = "bank_summary"
TRACKER = "daily_tracker"


class NoBankFileError(FileNotFoundError):
    """No bank file is named for the business day; nothing was loaded."""


class UnreadableBankRowsError(ValueError):
    """A strict load found bank rows whose amount or deposit time cannot be read."""


def load_bank_cells(cells: DataFrame, out: str, strict: bool = False,
                    publication: sinks.Publication | None = None) -> DataFrame:
    """Loads bank rows given as text cells (from the rows table, workbooks or CSV
    files) into the staging table, quarantining unreadable rows.

    The input is read and typed once for both tables, which appear together: at once, or
    with the other tables of ``publication``. With ``strict`` the load fails instead when
    any row is unreadable, naming the files involved, and both tables are left as they were.
    """
    tables = publication or sinks.Publication(cells.sparkSession, out)
    conformed = bank_mis.conform(cells).persist()
    try:
        quarantine = tables.write(QUARANTINE, bank_mis.quarantined(conformed))
        if strict:
            bad = (quarantine.groupBy("source_file").count().orderBy("source_file").collect())
            if bad:
                files = ", ".join(f"{r.source_file} ({r['count']} rows)" for r in bad)
                raise UnreadableBankRowsError(f"unreadable amount or deposit time in {files}")
        staging = tables.write(STAGING, bank_mis.staged(conformed))
    finally:
        conformed.unpersist()
    if publication is None:
        tables.commit()
    return staging


def load_bank_drop(spark: SparkSession, drop_root: str, day: date, out: str,
                   fmt: str = "xlsx", strict: bool = False) -> DataFrame:
    """Loads the business day's files from the dated drop folders (workbooks, or
    CSV files of the same layout). A day with no file fails with Spark's
    path-not-found error before anything is written; ``strict`` fails on any
    unreadable row (see ``load_bank_cells``)."""
    glob = workbook.dated_drop_glob(drop_root, day, extension=fmt)
    if fmt == "csv":
        cells = workbook.read_csv_files(spark, drop_root, glob)
    else:
        cells = workbook.read_workbooks(spark, drop_root, glob)
    with session.one_file_per_task(spark):
        return load_bank_cells(cells, out, strict)


def load_bank_day(rows: DataFrame, day: date, out: str,
                  publication: sinks.Publication | None = None) -> DataFrame:
    """Loads the bank rows of the files named for ``day`` into the staging table.

    Unreadable rows go to the quarantine table with file and row. When no file
    is named for the day the load fails before anything is written, leaving
    the previous staging table untouched.
    """
    day_rows = bank_mis.files_for_day(rows, day)
    if day_rows.isEmpty():
        raise NoBankFileError(f"no bank file is named for business day {day.isoformat()}")
    return load_bank_cells(day_rows, out, publication=publication)


def run_daily(spark: SparkSession, tables: Tables, cfg: ReconConfig, out: str,
              parallel: int = 4) -> DataFrame:
    """Runs the whole daily job for ``cfg.day`` and returns the stored tracker row.

    The detail report covers ``cfg.start``..``cfg.end`` and takes its bank side
    from every file named in that period; the daily reports read the day's
    staging table. No report reads another, so after the load the seven are
    written by ``parallel`` concurrent Spark jobs, which keeps a cluster busy
    while small reports finish. The bank tables and all reports are published
    together; a failure in any of them leaves every table as it was.
    """
    day = cfg.day
    publication = sinks.Publication(spark, out)
    staging = load_bank_day(tables.bank_rows, day, out, publication)
    period_bank = bank_mis.stage_rows(bank_mis.files_for_days(tables.bank_rows, cfg.start,
                                                              cfg.end))
    built = {
        DETAIL: reports.transaction_recon(tables.requests, tables.ledger, tables.owners,
                                          tables.approvals, tables.topups, period_bank, cfg,
                                          cfg.start, cfg.end),
        CARD_LIMITS: reports.card_limits_report(tables.requests, cfg, day),
        LEDGER_SUMMARY: reports.ledger_summary(tables.ledger, cfg, day),
        TOPUP_SUMMARY: reports.topup_summary(tables.approvals, tables.topups, tables.requests,
                                             cfg, day),
        REQUEST_SUMMARY: reports.request_summary(tables.requests, cfg, day),
        BANK_SUMMARY: reports.bank_summary(staging, day),
        TRACKER: reports.daily_tracker(tables.requests, tables.ledger, tables.approvals,
                                       tables.topups, staging, cfg, day),
    }
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = {name: pool.submit(publication.write, name, df) for name, df in built.items()}
        stored = {name: f.result() for name, f in written.items()}
    publication.commit()
    return stored[TRACKER]
