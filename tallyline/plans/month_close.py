"""The month-end close: six reports made from one state of the inputs and published together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators import dedup
from tallyline.operators.topups import accepted_topups
from tallyline.plans import agents, history, register, reports
from tallyline.sinks.tables import Publication
from tallyline.sources import bank_mis
from tallyline.sources.tables import Tables

# The amount that stands for each report in the close's summary.
CONTROL = {"detail": "ledger_amount", "tracker": "diff_credited", "partners": "diff_credited", "agents": "net_amount",
           "statement": "diff_statement", "exceptions": "credited_amount"}


def close_month(tables: Tables, cfg: ReconConfig, out: str) -> DataFrame:
    """Makes and publishes the period's six reports (see ``publish_month``). What several of them
    need is made once, before they start side by side, and kept on the executors' disks meanwhile."""
    built, shared = month_reports(tables, cfg)
    kept = []
    try:
        for step in shared:
            kept.append(step.persist(StorageLevel.DISK_ONLY))
            step.count()
        return publish_month(built, out)
    finally:
        for step in kept:
            step.unpersist()


def month_reports(tables: Tables, cfg: ReconConfig) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The six reports of the period, by name, and the steps that several of them contain. Spark
    reads such a step from storage wherever a report repeats it, once it is persisted. Every input
    table is looked up once, so files that arrive while the close runs reach all reports or none."""
    requests, ledger, owners = tables.requests, tables.ledger, tables.owners
    approvals, topups, statement = tables.approvals, tables.topups, tables.statement
    staged = bank_mis.stage_rows(tables.bank_rows)
    month = C.month_start("month").between(F.trunc(F.lit(cfg.start), "month"), F.lit(cfg.end))
    shared = [staged, reports.bank_deposits(staged, cfg.start, cfg.end),
              accepted_topups(approvals, topups, requests, cfg, cfg.start, cfg.end, by_day=True)]
    return {
        "detail": reports.transaction_recon(requests, ledger, owners, approvals, topups, staged, cfg, cfg.start, cfg.end,
                                            by_day=True),
        "tracker": reports.tracker_by_day(requests, ledger, approvals, topups, staged, cfg, cfg.start, cfg.end),
        "partners": history.monthly_rollup(
            history.partner_daily_tracker(requests, ledger, approvals, topups, cfg, cfg.start, cfg.end)),
        "agents": agents.agent_monthly_statement(ledger, owners, cfg).where(month),
        "statement": history.statement_variance(requests, statement, cfg, cfg.start, cfg.end),
        "exceptions": register.exception_register(requests, ledger, approvals, topups, dedup.dedup_second(staged), cfg),
    }, shared


def publish_month(built: dict[str, DataFrame], out: str, parallel: int = 3) -> DataFrame:
    """Writes the reports below ``out`` and shows all of them at once; if one fails, every table
    keeps its earlier content. Returns each report's row count and control amount."""
    spark = next(iter(built.values())).sparkSession
    publication = Publication(spark, out)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = {name: pool.submit(publication.write, name, df) for name, df in built.items()}
        stored = {name: f.result() for name, f in written.items()}
    publication.commit()
    summaries = [df.agg(F.count("*").alias("row_count"), C.total(C.zero_filled(F.sum(CONTROL[name]))).alias("control_amount"))
                 .select(F.lit(name).alias("report"), "row_count", "control_amount") for name, df in stored.items()]
    result = summaries[0]
    for summary in summaries[1:]:
        result = result.unionByName(summary)
    return result
