"""Runnable jobs: each takes a Spark session and the folder of input tables.

These are the entry points a scheduler calls. They pin the session to UTC,
read the tables with their declared schemas, run one report or check with the
default run parameters (``ReconConfig``), write what the job owns under the
output folder (see ``tallyline.session.output_root``) and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import session
from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions import columns as C
from tallyline.operators import dedup
from tallyline.operators.topups import accepted_topups as _accepted_topups
from tallyline.operators.graph import WorkArea
from tallyline.plans import (
    agents, analytics, approx, balances, bank_store, cases, causes, daily, exceptions, exposure, history, month_close,
    register, reports, settlements,
)
from tallyline.sinks import tables as sinks
from tallyline.sources import bank_mis
from tallyline.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, root)


def _out(spark: SparkSession, name: str, source: str | None = None) -> str:
    return session.table_path(spark, name, source)


# --------------------------------------------------------------------------- bank file load

def bank_mis_load(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Loads the business day's bank rows into the typed staging table."""
    t = _tables(spark, root)
    return daily.load_bank_day(t.bank_rows, cfg.day, session.output_root(spark))


def bank_mis_validate(spark: SparkSession, root: str) -> DataFrame:
    """Per-file quality counts of every bank file."""
    return bank_mis.validate(_tables(spark, root).bank_rows)


def bank_dedup_second(spark: SparkSession, root: str) -> DataFrame:
    """All staged bank rows, one per card and whole second."""
    t = _tables(spark, root)
    return dedup.dedup_columns(dedup.dedup_second(bank_mis.stage_rows(t.bank_rows)))


# --------------------------------------------------------------------------- daily reports

def accepted_topups(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Accepted card-deposit approvals of the period paired with their summed top-ups."""
    t = _tables(spark, root)
    return _accepted_topups(t.approvals, t.topups, t.requests, cfg, cfg.start, cfg.end)


def transaction_recon(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Detail report of the period, written over the detail report table."""
    t = _tables(spark, root)
    bank = bank_mis.stage_rows(bank_mis.files_for_days(t.bank_rows, cfg.start, cfg.end))
    df = reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups, bank,
                                   cfg, cfg.start, cfg.end)
    return sinks.overwrite(df, _out(spark, daily.DETAIL))


def card_limits_report(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's extreme successful deposits and peak per-card use, written over the card limits table."""
    t = _tables(spark, root)
    return sinks.overwrite(reports.card_limits_report(t.requests, cfg, cfg.day),
                           _out(spark, daily.CARD_LIMITS))


def ledger_summary(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's partner credits, charges and reversals by comment and type, written over its table."""
    t = _tables(spark, root)
    return sinks.overwrite(reports.ledger_summary(t.ledger, cfg, cfg.day),
                           _out(spark, daily.LEDGER_SUMMARY))


def topup_summary(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's accepted top-ups for the partner's requests, written over its table."""
    t = _tables(spark, root)
    return sinks.overwrite(reports.topup_summary(t.approvals, t.topups, t.requests, cfg, cfg.day),
                           _out(spark, daily.TOPUP_SUMMARY))


def request_summary(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's partner request amounts by status and description, written over its table."""
    t = _tables(spark, root)
    return sinks.overwrite(reports.request_summary(t.requests, cfg, cfg.day),
                           _out(spark, daily.REQUEST_SUMMARY))


def bank_summary(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's deduplicated bank total from the day's files, written over its table."""
    t = _tables(spark, root)
    staged = bank_mis.stage_day(t.bank_rows, cfg.day)
    return sinks.overwrite(reports.bank_summary(staged, cfg.day), _out(spark, daily.BANK_SUMMARY))


def daily_tracker(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's control totals and the two variances, written over the tracker table."""
    t = _tables(spark, root)
    staged = bank_mis.stage_day(t.bank_rows, cfg.day)
    df = reports.daily_tracker(t.requests, t.ledger, t.approvals, t.topups, staged, cfg, cfg.day)
    return sinks.overwrite(df, _out(spark, daily.TRACKER))


def daily_recon_run(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The whole daily job; returns the stored tracker row."""
    t = _tables(spark, root)
    return daily.run_daily(spark, t, cfg, session.output_root(spark))


# --------------------------------------------------------------------------- whole history

def request_summary_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Request amounts and counts per day, partner code, status and description."""
    t = _tables(spark, root)
    return reports.request_summary_by_day(t.requests).select(
        "day", "agg_id", "processing_status", "processing_desc", "amount", "request_count")


def ledger_summary_all_days(spark: SparkSession, root: str,
                            cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Partner credits, charges and reversals per day, comment and type."""
    return reports.ledger_summary_by_day(_tables(spark, root).ledger, cfg)


def topup_summary_all_days(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Accepted top-ups per day, approval status and request partner."""
    t = _tables(spark, root)
    return reports.topup_summary_by_day(t.approvals, t.topups, t.requests, cfg)


def bank_summary_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The bank's deduplicated total for every business day with a file."""
    t = _tables(spark, root)
    return reports.bank_summary_by_day(bank_mis.stage_rows(t.bank_rows))


def bank_summary_by_deposit_day(spark: SparkSession, root: str) -> DataFrame:
    """The bank's deduplicated total per deposit day, counting rows that came late."""
    t = _tables(spark, root)
    return history.bank_summary_by_deposit_day(
        dedup.dedup_second(bank_mis.stage_rows(t.bank_rows)))


def card_limits_all_days(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The card limits report for every day, with the day."""
    return reports.card_limits_by_day(_tables(spark, root).requests, cfg)


def tracker_backfill(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Daily control totals for every day with partner requests, in one job."""
    t = _tables(spark, root)
    return reports.tracker_by_day(t.requests, t.ledger, t.approvals, t.topups,
                                  bank_mis.stage_rows(t.bank_rows), cfg)


def partner_daily_tracker(spark: SparkSession, root: str,
                          cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Daily control totals per partner: requests against ledger credits and top-ups."""
    t = _tables(spark, root)
    return history.partner_daily_tracker(t.requests, t.ledger, t.approvals, t.topups, cfg)


def monthly_rollup(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Month totals per partner, summed from the daily per-partner totals."""
    t = _tables(spark, root)
    return history.monthly_rollup(
        history.partner_daily_tracker(t.requests, t.ledger, t.approvals, t.topups, cfg))


def statement_variance(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Each day's net partner requests against the statement's settlement credits."""
    t = _tables(spark, root)
    return history.statement_variance(t.requests, t.statement, cfg, cfg.start, cfg.end)


def tracker_history_append(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Appends each day's tracker row of the period to the tracker history table,
    one partition per day. A stopped run continues; after a finished one all days are
    computed again, so corrected input reaches the history."""
    t = _tables(spark, root)
    staged = bank_mis.stage_rows(t.bank_rows)

    def build(days):
        rows = reports.tracker_by_day(t.requests, t.ledger, t.approvals, t.topups, staged, cfg,
                                      min(days), max(days))
        return rows.where(F.col("day").isin(*days))

    out = history.write_days(spark, _out(spark, "daily_tracker_history", root), cfg.days(), "day",
                             build)
    return out.select(*reports.TRACKER_COLUMNS)


def recon_detail_daily_overwrite(spark: SparkSession, root: str,
                                 cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The detail report of each day of the period, each day reconciled on its own,
    in a day-partitioned table where writing a day replaces only its partition."""
    t = _tables(spark, root)
    staged = bank_mis.stage_rows(t.bank_rows)

    def build(days):
        rows = reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                         staged, cfg, min(days), max(days), by_day=True)
        return rows.where(F.col("report_day").isin(*days))

    return history.write_days(spark, _out(spark, "recon_detail_daily", root), cfg.days(), "report_day",
                              build)


def recon_detail_by_day(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The detail report of every day of the period in one job, each day reconciled on
    its own."""
    t = _tables(spark, root)
    rows = reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                     bank_mis.stage_rows(t.bank_rows), cfg, cfg.start, cfg.end, by_day=True)
    return rows.select("report_day", *[c for c in rows.columns if c != "report_day"])


def bank_staging_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges every bank file into the persistent all-days store, file by file, and returns
    its readable rows."""
    t = _tables(spark, root)
    return bank_mis.staged(bank_store.take_in(t.bank_rows, _out(spark, "bank_files", root)))


def bank_drop_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Loads all days of bank files in one job and reports, per business day, what was
    expected, found, loaded and set aside."""
    t = _tables(spark, root)
    return bank_store.drop_report(bank_store.take_in(t.bank_rows, _out(spark, "bank_files", root)))


def bank_resend_restatement(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Takes in bank files that were delivered again and restates the days they touch, in
    the store, in the tracker history and in the result."""
    t = _tables(spark, root)
    path = _out(spark, "bank_files_restated", root)
    business_day = C.file_business_date("source_file")
    days = sorted(r[0] for r in t.bank_resends.select(business_day.alias("day")).distinct().collect() if r[0])
    first = t.bank_rows.where(business_day.isin(*days))
    bank_store.take_in(first, path)
    new = bank_mis.staged(bank_store.on_days(bank_store.take_in(t.bank_resends, path), days))
    if days:
        tracker = reports.tracker_by_day(t.requests, t.ledger, t.approvals, t.topups, new, cfg, days[0], days[-1])
        sinks.replace_days(tracker.where(F.col("day").isin(*days)), _out(spark, "daily_tracker_history", root), "day", days)
    return bank_store.restated_days(bank_mis.stage_rows(first), new, t.bank_resends, t.requests, cfg, days)


def month_close_run(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The whole month-end close: makes the period's six reports, publishes them together and
    returns their row counts and control amounts."""
    t = _tables(spark, root)
    return month_close.close_month(t, cfg, _out(spark, "month_close"))


def wallet_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's postings, closing balance and lowest balance on every day with a posting."""
    return balances.wallet_balance_history(_tables(spark, root).ledger)


def settlement_batch_recon(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Bank settlements per deposit day and batch, against the deposits they pay for and the
    day's bank total."""
    t = _tables(spark, root)
    staged = bank_mis.stage_rows(t.bank_rows)
    return settlements.settlement_batch_recon(t.statement, t.settlement_items, dedup.dedup_second(staged),
                                              reports.bank_summary_by_day(staged), cfg)


def settlement_claims(spark: SparkSession, root: str) -> DataFrame:
    """Deposits the bank has not paid for, paid short or paid more than once."""
    t = _tables(spark, root)
    return settlements.settlement_claims(bank_mis.stage_rows(t.bank_rows), t.settlement_items)


def agent_funding_exposure(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Each day's closing and highest amount advanced to agents that the bank has yet to pay for."""
    t = _tables(spark, root)
    return exposure.agent_funding_exposure(t.requests, t.ledger, t.topups, _deduped_bank(t), t.settlement_items,
                                           t.statement, cfg)


def deposit_case_history(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Everything that happened to every deposit request, in order of time."""
    t = _tables(spark, root)
    return cases.deposit_case_history(t.requests, t.approvals, t.topups, t.ledger, bank_mis.stage_rows(t.bank_rows),
                                      t.settlement_items, t.statement, cfg)


def credit_variance_causes(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Each day's difference between successful deposits and credits, split into its causes."""
    t = _tables(spark, root)
    return causes.credit_variance_causes(t.requests, t.ledger, t.approvals, t.topups, cfg)


def bank_variance_causes(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Each day's difference between completed deposits and the bank's report, split into its causes."""
    t = _tables(spark, root)
    return causes.bank_variance_causes(t.requests, bank_mis.stage_rows(t.bank_rows), cfg)


# --------------------------------------------------------------------------- exceptions

def _deduped_bank(t: Tables) -> DataFrame:
    return dedup.dedup_second(bank_mis.stage_rows(t.bank_rows))


def exception_register(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every deposit request with something wrong, all its findings, and the amounts at stake."""
    t = _tables(spark, root)
    return register.exception_register(t.requests, t.ledger, t.approvals, t.topups, _deduped_bank(t), cfg)


def duplicate_request_ids(spark: SparkSession, root: str) -> DataFrame:
    """Request ids logged more than once: exact repeats versus re-logged requests."""
    return exceptions.duplicate_request_ids(_tables(spark, root).requests)


def duplicate_ledger_loads(spark: SparkSession, root: str) -> DataFrame:
    """Ledger postings loaded more than once and the amount the copies add."""
    return exceptions.duplicate_ledger_loads(_tables(spark, root).ledger)


def approval_repeats(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Approval ids recorded more than once: exact repeats versus re-approvals."""
    return exceptions.approval_repeats(_tables(spark, root).approvals, cfg)


def topup_split_payments(spark: SparkSession, root: str) -> DataFrame:
    """Top-ups paid in several rows for one source id."""
    return exceptions.topup_split_payments(_tables(spark, root).topups)


def wallet_owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Agents with several wallets and wallets with several agents."""
    return exceptions.wallet_owner_conflicts(_tables(spark, root).owners)


def partner_text_variants(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Partner codes that miss exact filters only by case or surrounding spaces."""
    return exceptions.partner_text_variants(_tables(spark, root).requests, cfg)


def topup_without_approval(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Card-deposit top-ups without an accepted approval."""
    t = _tables(spark, root)
    return exceptions.topup_without_approval(t.topups, t.approvals, cfg)


def approval_without_topup(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Accepted card-deposit approvals for which nothing was paid."""
    t = _tables(spark, root)
    return exceptions.approval_without_topup(t.approvals, t.topups, cfg)


def pending_requests_aging(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Requests never resolved to success or failure, with their age."""
    return exceptions.pending_requests_aging(_tables(spark, root).requests, cfg)


def late_logged_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request rows logged on a later day than their business date."""
    return exceptions.late_logged_requests(_tables(spark, root).requests)


def card_limit_breaches(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Card-days of successful partner deposits above the count or amount limit."""
    return exceptions.card_limit_breaches(_tables(spark, root).requests, cfg)


def top_agents_by_deposits(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The agents with the largest successful partner deposit totals."""
    return exceptions.top_agents_by_deposits(_tables(spark, root).requests, cfg)


def credit_latency(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Seconds from logging a successful partner deposit to its first credit."""
    t = _tables(spark, root)
    return exceptions.credit_latency(t.requests, t.ledger, cfg)


def cross_day_credits(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Partner credits posted on another day than their request was logged."""
    t = _tables(spark, root)
    return exceptions.cross_day_credits(t.ledger, t.requests, cfg)


def ledger_only_credits(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Partner deposit credits that name no logged request."""
    t = _tables(spark, root)
    return exceptions.ledger_only_credits(t.ledger, t.requests, cfg)


def unknown_wallet_credits(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Partner deposit credits posted to wallets no agent owns."""
    t = _tables(spark, root)
    return exceptions.unknown_wallet_credits(t.ledger, t.owners, cfg)


def double_credited_requests(spark: SparkSession, root: str,
                             cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Requests credited more than once, by the ledger, by top-ups or both."""
    t = _tables(spark, root)
    return exceptions.double_credited_requests(t.requests, t.ledger, t.topups, cfg)


def failed_but_credited(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Requests that only ever failed but still received a credit or top-up."""
    t = _tables(spark, root)
    return exceptions.failed_but_credited(t.requests, t.ledger, t.topups, cfg)


def missing_credit_requests(spark: SparkSession, root: str,
                            cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Successful partner requests never credited by ledger or accepted top-up."""
    t = _tables(spark, root)
    return exceptions.missing_credit_requests(t.requests, t.ledger, t.approvals, t.topups, cfg)


def amount_mismatch_requests(spark: SparkSession, root: str,
                             cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Successful partner requests whose credited or bank amount differs."""
    t = _tables(spark, root)
    return exceptions.amount_mismatch_requests(t.requests, t.ledger, t.topups, _deduped_bank(t),
                                               cfg)


def late_bank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bank rows that arrived in a later day's file than their deposit day."""
    return exceptions.late_bank_rows(bank_mis.stage_rows(_tables(spark, root).bank_rows))


def bank_same_second_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Card-seconds holding different bank ids, where dedup drops a deposit."""
    return exceptions.bank_same_second_collisions(
        bank_mis.stage_rows(_tables(spark, root).bank_rows))


def unmatched_bank_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bank rows whose reference matches no logged request."""
    t = _tables(spark, root)
    return exceptions.unmatched_bank_deposits(_deduped_bank(t), t.requests)


def bank_coverage_by_day(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per day: partner requests the bank reported, and bank rows matching none."""
    t = _tables(spark, root)
    staged = bank_mis.stage_rows(t.bank_rows)
    return exceptions.bank_coverage_by_day(t.requests, dedup.dedup_second(staged),
                                           reports.bank_deposits(staged), cfg)


def open_items_carry_forward(spark: SparkSession, root: str,
                             cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Open (uncredited) successful partner deposits at each day's end."""
    t = _tables(spark, root)
    return exceptions.open_items_carry_forward(t.requests, t.ledger, t.topups, cfg)


# --------------------------------------------------------------------------- approximate profiles

def approx_distinct_cards_per_day(spark: SparkSession, root: str,
                                  cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Approximate distinct deposit cards per day and partner."""
    return approx.approx_distinct_cards_per_day(_tables(spark, root).requests, cfg)


def deposit_amount_quantiles(spark: SparkSession, root: str,
                             cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Approximate amount quantiles of successful deposits per partner."""
    return approx.deposit_amount_quantiles(_tables(spark, root).requests, cfg)


def approx_credit_latency_quantiles(spark: SparkSession, root: str,
                                    cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Approximate daily quantiles of request-to-credit latency."""
    t = _tables(spark, root)
    return approx.approx_credit_latency_quantiles(
        exceptions.credit_latency(t.requests, t.ledger, cfg))


def approx_top_cards(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cards carrying at least one percent of successful partner deposits."""
    return approx.approx_top_cards(_tables(spark, root).requests, cfg)


# --------------------------------------------------------------------------- agents and review aids

def agent_daily_recon(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per agent and day: successful deposits against credits and top-ups."""
    t = _tables(spark, root)
    return agents.agent_daily_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups, cfg)


def agent_monthly_statement(spark: SparkSession, root: str,
                            cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per agent and month: partner credits, charges and reversals."""
    t = _tables(spark, root)
    return agents.agent_monthly_statement(t.ledger, t.owners, cfg)


def agent_card_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of agents sharing cards or wallets, written to the clusters table."""
    t = _tables(spark, root)
    work = WorkArea(spark)
    try:
        return sinks.overwrite(agents.agent_card_clusters(t.requests, t.owners, work),
                               _out(spark, "agent_clusters"))
    finally:
        work.close()


def fuzzy_bank_request_match(spark: SparkSession, root: str,
                             cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Pairs bank rows and requests that both lack a reference, closest first."""
    t = _tables(spark, root)
    return analytics.fuzzy_bank_request_match(t.requests, _deduped_bank(t), cfg)


def card_deposit_anomaly_scores(spark: SparkSession, root: str,
                                cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Scores card-days against the card's history and its peers."""
    t = _tables(spark, root)
    return analytics.card_deposit_anomaly_scores(t.requests, _deduped_bank(t), cfg)


def daily_deposit_forecast(spark: SparkSession, root: str,
                           cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Seven-day forecast of each partner's successful deposits."""
    return analytics.daily_deposit_forecast(_tables(spark, root).requests, cfg)


def bank_quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bank rows the load sets aside, with what could not be read."""
    return exceptions.bank_quarantine_rows(_tables(spark, root).bank_rows)


def charges_without_credit(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Partner card charges for deposits that were never credited."""
    return exceptions.charges_without_credit(_tables(spark, root).ledger, cfg)


def agent_variance_ranking(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The agents whose deposits and credits disagree the most over the period."""
    t = _tables(spark, root)
    daily_rows = agents.agent_daily_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                          cfg)
    return agents.agent_variance_ranking(daily_rows, cfg)
