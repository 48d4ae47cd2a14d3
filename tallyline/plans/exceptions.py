"""Exception reports: the rows behind a variance.

The daily reports show that totals disagree; these find the requests,
postings, top-ups and bank rows that make them disagree. All are grouped
aggregates and semi/anti joins on one key; "repeats" are found with a first
aggregation on the whole row, then one on the key, so no group is ever held
in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.schemas import TOTAL
from tallyline.sources import bank_mis

MICROS_PER_HOUR = 3_600_000_000


def _credits(ledger: DataFrame, comments: list[str]) -> DataFrame:
    """Deposit credits with the given comments, each posting once (postings loaded
    twice carry the same ``ledger_entry_id`` and are copies)."""
    return ledger.where(F.col("comments").isin(*comments)).dropDuplicates(["ledger_entry_id"])


def _all_credit_comments(cfg: ReconConfig) -> list[str]:
    return [cfg.credit_comment(p) for p in cfg.partners]


# --------------------------------------------------------------------------- repeated rows

def duplicate_request_ids(requests: DataFrame) -> DataFrame:
    """Request ids logged in more than one row: exact repeats versus re-logged requests."""
    cols = requests.columns
    whole = requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy("log_id")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("processing_status").alias("status_count"),
                 F.min("log_date_time").alias("first_logged_at"),
                 F.max("log_date_time").alias("last_logged_at"))
            .where(F.col("row_count") > 1)
            .select("log_id", F.col("row_count").cast("bigint"),
                    F.col("distinct_rows").cast("bigint"), F.col("status_count").cast("bigint"),
                    "first_logged_at", "last_logged_at"))


def duplicate_ledger_loads(ledger: DataFrame) -> DataFrame:
    """Postings loaded more than once and the amount the extra copies add."""
    agg = (ledger.groupBy("ledger_entry_id")
           .agg(F.count(F.lit(1)).alias("copies"), F.max("comments").alias("comments"),
                F.max("amount_transferred").alias("amount"))
           .where(F.col("copies") > 1))
    return agg.select("ledger_entry_id", F.col("copies").cast("bigint"), "comments",
                      C.total(F.col("amount") * (F.col("copies") - 1)).alias("excess_amount"))


def approval_repeats(approvals: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Approval ids recorded more than once: exact repeats versus re-approvals."""
    whole = approvals.groupBy(*approvals.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy("identificationnumber")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("accept_date_time").alias("accept_time_count"),
                 F.max(F.col("status") == cfg.accepted).alias("accepted"))
            .where(F.col("row_count") > 1)
            .select("identificationnumber", F.col("row_count").cast("bigint"),
                    F.col("distinct_rows").cast("bigint"),
                    F.col("accept_time_count").cast("bigint"),
                    F.coalesce("accepted", F.lit(False)).alias("accepted")))


def topup_split_payments(topups: DataFrame) -> DataFrame:
    """Top-ups paid in several rows for one source id."""
    return (topups.groupBy("source_tid")
            .agg(F.count(F.lit(1)).alias("topup_rows"), C.total(F.sum("amount")).alias("total_amount"),
                 F.min("txn_date_time").alias("first_paid_at"),
                 F.max("txn_date_time").alias("last_paid_at"))
            .where(F.col("topup_rows") > 1))


def wallet_owner_conflicts(owners: DataFrame) -> DataFrame:
    """Agents with several wallets and wallets with several agents."""
    per_agent = (owners.groupBy(F.col("retailer_id").alias("entity_id"))
                 .agg(F.count_distinct("ret_wallet_id").alias("linked_count"),
                      F.count(F.lit(1)).alias("row_count"))
                 .where(F.col("linked_count") >= 2)
                 .select(F.lit("retailer").alias("entity_type"), "entity_id", "linked_count",
                         "row_count"))
    per_wallet = (owners.where(F.col("ret_wallet_id").isNotNull())
                  .groupBy(F.col("ret_wallet_id").alias("entity_id"))
                  .agg(F.count_distinct("retailer_id").alias("linked_count"),
                       F.count(F.lit(1)).alias("row_count"))
                  .where(F.col("linked_count") >= 2)
                  .select(F.lit("wallet").alias("entity_type"), "entity_id", "linked_count",
                          "row_count"))
    return per_agent.unionByName(per_wallet).select(
        "entity_type", "entity_id", F.col("linked_count").cast("bigint"),
        F.col("row_count").cast("bigint"))


def partner_text_variants(requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Partner codes that miss every exact filter only by case or surrounding spaces."""
    normalized = F.upper(C.trimmed("agg_id"))
    return (requests.where(F.col("agg_id").isNotNull() & ~F.col("agg_id").isin(*cfg.partners)
                           & normalized.isin(*cfg.partners))
            .groupBy("agg_id")
            .agg(F.max(normalized).alias("normalized"), F.count(F.lit(1)).alias("row_count"),
                 C.total(F.sum("amount")).alias("amount")))


# --------------------------------------------------------------------------- top-ups and approvals

def topup_without_approval(topups: DataFrame, approvals: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Card-deposit top-ups with no accepted approval behind them."""
    accepted = (approvals.where(F.col("status") == cfg.accepted)
                .select(F.col("identificationnumber").alias("id")).distinct())
    paid = topups.where(C.has_marker("source_tid", cfg.id_marker))
    return (paid.join(accepted, paid.source_tid == accepted.id, "left_anti")
            .select("topup_id", "source_tid", "amount", "txn_date_time"))


def approval_without_topup(approvals: DataFrame, topups: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Accepted card-deposit approvals for which no top-up was ever paid."""
    accepted = (approvals.where((F.col("status") == cfg.accepted)
                                & C.has_marker("identificationnumber", cfg.id_marker))
                .groupBy("identificationnumber")
                .agg(F.count(F.lit(1)).alias("approval_rows"),
                     F.min("accept_date_time").alias("first_accepted_at")))
    paid = topups.select(F.col("source_tid").alias("id")).distinct()
    return accepted.join(paid, accepted.identificationnumber == paid.id, "left_anti")


# --------------------------------------------------------------------------- requests

def pending_requests_aging(requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Requests never resolved to success or failure, aged at the as-of instant."""
    resolved = F.col("processing_status").isin(cfg.success, cfg.failed)
    agg = (requests.groupBy("log_id")
           .agg(F.max(F.coalesce(resolved, F.lit(False))).alias("resolved"),
                F.max("agg_id").alias("agg_id"), F.max("amount").alias("amount"),
                F.min("log_date_time").alias("first_logged_at"))
           .where(~F.col("resolved")))
    as_of = F.unix_micros(F.lit(C.instant(cfg.as_of_day)))
    age = F.floor((as_of - F.unix_micros("first_logged_at")) / F.lit(MICROS_PER_HOUR))
    return agg.select("log_id", "agg_id", "amount", "first_logged_at",
                      age.cast("bigint").alias("age_hours"))


def late_logged_requests(requests: DataFrame) -> DataFrame:
    """Request rows logged on a later UTC day than their business date."""
    log_day = C.utc_day("log_date_time")
    agg = (requests.where(log_day > F.col("txn_date"))
           .groupBy("log_id", "log_date_time")
           .agg(F.max("txn_date").alias("txn_date"), F.max("agg_id").alias("agg_id"),
                F.max("amount").alias("amount")))
    return agg.select("log_id", "log_date_time", "txn_date", "agg_id", "amount",
                      F.datediff(C.utc_day("log_date_time"), F.col("txn_date")).alias("days_late"))


def card_limit_breaches(requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Card-days of successful partner deposits above the count or amount limit."""
    rows = requests.where((F.col("agg_id") == cfg.partner)
                          & (F.col("processing_status") == cfg.success)
                          & F.col("card_no").isNotNull())
    agg = (rows.groupBy("card_no", C.utc_day("log_date_time").alias("day"))
           .agg(F.count(F.lit(1)).alias("deposit_count"),
                C.total(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_amount")))
    over_count = F.col("deposit_count") > cfg.card_count_limit
    over_amount = F.col("total_amount") > F.lit(cfg.card_amount_limit).cast(TOTAL)
    return (agg.where(over_count | over_amount)
            .select("card_no", "day", F.col("deposit_count").cast("bigint"), "total_amount",
                    over_count.alias("over_count"), over_amount.alias("over_amount")))


def top_agents_by_deposits(requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """The agents with the largest successful partner deposit totals.

    Planned as a top-k (each task keeps its own best k before one merge), so
    no global sort or single-partition window runs over all agents; the rank
    is numbered over the k survivors only.
    """
    agg = (requests.where((F.col("agg_id") == cfg.partner)
                          & (F.col("processing_status") == cfg.success))
           .groupBy("client_id")
           .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("request_count"))
           .where(F.col("amount").isNotNull()))
    order = [F.col("amount").desc(), F.col("client_id").asc()]
    top = agg.orderBy(*order).limit(cfg.top_agents)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "client_id", C.total("amount").alias("amount"),
                         F.col("request_count").cast("bigint"))


# --------------------------------------------------------------------------- credits

def credit_latency(requests: DataFrame, ledger: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Seconds from logging a successful partner deposit to its first wallet credit."""
    logged = (requests.where((F.col("agg_id") == cfg.partner)
                             & (F.col("processing_status") == cfg.success))
              .groupBy("log_id").agg(F.min("log_date_time").alias("logged_at")))
    first = (ledger.where(F.col("comments") == cfg.credit_comment())
             .groupBy(F.col("unique_identification_no").alias("c_id"))
             .agg(F.min("transfer_date").alias("first_credit_at")))
    joined = logged.join(first, logged.log_id == first.c_id, "inner")
    seconds = (F.unix_micros("first_credit_at") - F.unix_micros("logged_at")) / F.lit(1e6)
    return joined.select("log_id", "logged_at", "first_credit_at",
                         seconds.cast("double").alias("latency_seconds"))


def cross_day_credits(ledger: DataFrame, requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Partner credits posted on another UTC day than their request was logged."""
    credits = _credits(ledger, [cfg.credit_comment()])
    first = (requests.groupBy("log_id").agg(F.min("log_date_time").alias("first_logged")))
    j = credits.join(first, credits.unique_identification_no == first.log_id, "inner")
    j = j.select("ledger_entry_id", "log_id", C.utc_day("first_logged").alias("request_day"),
                 C.utc_day("transfer_date").alias("credit_day"), "amount_transferred")
    return (j.where(F.col("request_day") != F.col("credit_day"))
            .select("ledger_entry_id", "log_id", "request_day", "credit_day",
                    F.datediff("credit_day", "request_day").alias("day_gap"),
                    "amount_transferred"))


def ledger_only_credits(ledger: DataFrame, requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Partner deposit credits that name no logged request."""
    credits = _credits(ledger, [cfg.credit_comment()])
    ids = requests.select("log_id").where(F.col("log_id").isNotNull()).distinct()
    return (credits.join(ids, credits.unique_identification_no == ids.log_id, "left_anti")
            .select("ledger_entry_id", "unique_identification_no", "retailer_wallet_id",
                    "transfer_date", "amount_transferred"))


def unknown_wallet_credits(ledger: DataFrame, owners: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Partner deposit credits posted to wallets no agent owns (or to no wallet)."""
    credits = _credits(ledger, [cfg.credit_comment()])
    wallets = (owners.where(F.col("ret_wallet_id").isNotNull())
               .select("ret_wallet_id").distinct())
    return (credits.join(wallets, credits.retailer_wallet_id == wallets.ret_wallet_id, "left_anti")
            .select("ledger_entry_id", "unique_identification_no", "retailer_wallet_id",
                    "transfer_date", "amount_transferred"))


def _credited_ids(ledger: DataFrame, topups: DataFrame, comments: list[str]) -> DataFrame:
    """Per request id: distinct credit postings and top-up rows, with their sums."""
    posts = (_credits(ledger, comments)
             .select(F.col("unique_identification_no").alias("id"),
                     F.lit(1).alias("ledger_postings"), F.lit(0).alias("topup_rows"),
                     C.total("amount_transferred").alias("amount")))
    tops = topups.select(F.col("source_tid").alias("id"), F.lit(0).alias("ledger_postings"),
                         F.lit(1).alias("topup_rows"), C.total("amount").alias("amount"))
    return (posts.unionByName(tops).groupBy("id")
            .agg(F.sum("ledger_postings").alias("ledger_postings"),
                 F.sum("topup_rows").alias("topup_rows"),
                 C.total(F.sum("amount")).alias("credited_amount")))


def double_credited_requests(requests: DataFrame, ledger: DataFrame, topups: DataFrame,
                             cfg: ReconConfig) -> DataFrame:
    """Requests credited more than once, by ledger, by top-ups, or by both."""
    credited = _credited_ids(ledger, topups, _all_credit_comments(cfg))
    multi = credited.where(F.col("ledger_postings") + F.col("topup_rows") >= 2)
    ids = requests.select("log_id").distinct()
    return (multi.join(ids, multi.id == ids.log_id, "left_semi")
            .select(F.col("id").alias("log_id"), F.col("ledger_postings").cast("bigint"),
                    F.col("topup_rows").cast("bigint"), "credited_amount"))


def failed_but_credited(requests: DataFrame, ledger: DataFrame, topups: DataFrame,
                        cfg: ReconConfig) -> DataFrame:
    """Requests that only ever failed but still received a credit or a top-up."""
    st = F.col("processing_status")
    failed_only = (requests.groupBy("log_id")
                   .agg(F.max(F.coalesce(st == cfg.failed, F.lit(False))).alias("has_f"),
                        F.max(F.coalesce(st == cfg.success, F.lit(False))).alias("has_s"),
                        F.max("agg_id").alias("agg_id"))
                   .where(F.col("has_f") & ~F.col("has_s")))
    credited = _credited_ids(ledger, topups, _all_credit_comments(cfg))
    return (failed_only.join(credited, failed_only.log_id == credited.id, "inner")
            .select("log_id", "agg_id", "credited_amount"))


def missing_credit_requests(requests: DataFrame, ledger: DataFrame, approvals: DataFrame,
                            topups: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Successful partner requests credited neither by the ledger nor by an accepted top-up."""
    ok = (F.col("agg_id") == cfg.partner) & (F.col("processing_status") == cfg.success)
    cands = (requests.groupBy("log_id")
             .agg(F.max(F.coalesce(ok, F.lit(False))).alias("ok"),
                  F.min("log_date_time").alias("first_logged_at"),
                  F.count(F.lit(1)).alias("row_count"))
             .where(F.col("ok")))
    credited = (ledger.where(F.col("comments") == cfg.credit_comment())
                .select(F.col("unique_identification_no").alias("id")))
    accepted = (approvals.where(F.col("status") == cfg.accepted)
                .select(F.col("identificationnumber").alias("a_id")).distinct())
    topped = topups.join(accepted, topups.source_tid == accepted.a_id, "left_semi").select(
        F.col("source_tid").alias("id"))
    covered = credited.unionByName(topped).distinct()
    return (cands.join(covered, cands.log_id == covered.id, "left_anti")
            .select("log_id", "first_logged_at", F.col("row_count").cast("bigint")))


def amount_mismatch_requests(requests: DataFrame, ledger: DataFrame, topups: DataFrame,
                             deduped_bank: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Successful partner requests whose credited or bank-reported amount differs
    from the requested amount."""
    ok = (F.col("agg_id") == cfg.partner) & (F.col("processing_status") == cfg.success)
    asked = (requests.groupBy("log_id")
             .agg(F.max(F.coalesce(ok, F.lit(False))).alias("ok"),
                  F.max(F.when(ok, F.col("amount"))).alias("amount"))
             .where(F.col("ok"))
             .select("log_id", C.total(C.zero_filled("amount")).alias("request_amount")))
    credited = _credited_ids(ledger, topups, [cfg.credit_comment()]).select(
        "id", "credited_amount")
    refs = (requests.where(F.col("ref_no").isNotNull()).select("log_id", "ref_no").distinct())
    bank = deduped_bank.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "transaction_amount")
    banked = (refs.join(bank, refs.ref_no == bank.transaction_id, "inner")
              .groupBy(F.col("log_id").alias("b_id"))
              .agg(C.total(F.sum("transaction_amount")).alias("bank_amount")))
    j = (asked.join(credited, asked.log_id == credited.id, "left")
         .join(banked, asked.log_id == banked.b_id, "left"))
    out = j.select("log_id", "request_amount",
                   C.total(C.zero_filled("credited_amount")).alias("credited_amount"),
                   C.total(C.zero_filled("bank_amount")).alias("bank_amount"))
    return out.where((F.col("credited_amount") != F.col("request_amount"))
                     | (F.col("bank_amount") != F.col("request_amount")))


# --------------------------------------------------------------------------- bank rows

def late_bank_rows(staged: DataFrame) -> DataFrame:
    """Bank rows that arrived in a later day's file than their deposit day."""
    business = C.file_business_date("source_file")
    deposit = C.utc_day("transaction_date")
    return (staged.where(deposit < business)
            .select("source_file", "sheet_row", "transaction_id", "transaction_amount",
                    deposit.alias("deposit_day"), business.alias("business_date"),
                    F.datediff(business, deposit).alias("days_late")))


def bank_same_second_collisions(staged: DataFrame) -> DataFrame:
    """Card-and-second groups holding different transaction ids, where the dedup
    rule throws away a real deposit; ``kept_amount`` is the survivor's amount.

    The survivor is the smallest of a sort key built with NULLs last, taken as
    an aggregate, so the group is folded map-side rather than sorted whole.
    """
    def last_nulls(c):
        return [F.col(c).isNull(), F.col(c)]

    key = F.struct(*[x for c in ("transaction_date", "transaction_id", "transaction_amount",
                                 "request_id", "source_file", "sheet_row")
                     for x in last_nulls(c)], F.col("transaction_amount").alias("amt"))
    agg = (staged.groupBy("cdm_card_num",
                          F.date_trunc("second", "transaction_date").alias("deposit_second"))
           .agg(F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("transaction_id").alias("transaction_id_count"),
                C.total(F.sum("transaction_amount")).alias("total_amount"),
                F.min(key).alias("kept"))
           .where(F.col("transaction_id_count") >= 2))
    return agg.select("cdm_card_num", "deposit_second", F.col("row_count").cast("bigint"),
                      F.col("transaction_id_count").cast("bigint"), "total_amount",
                      F.col("kept.amt").alias("kept_amount"))


def unmatched_bank_deposits(deduped_bank: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicated bank rows whose reference matches no logged request (or is blank)."""
    refs = requests.where(F.col("ref_no").isNotNull()).select("ref_no").distinct()
    return (deduped_bank.join(refs, deduped_bank.transaction_id == refs.ref_no, "left_anti")
            .select("source_file", "sheet_row", "cdm_card_num", "transaction_id",
                    "transaction_amount", "transaction_date"))


def bank_coverage_by_day(requests: DataFrame, deduped_all: DataFrame, daily_bank: DataFrame,
                         cfg: ReconConfig) -> DataFrame:
    """Per day: how many completed partner requests the bank reported, and how
    many of the day's bank rows match no request at all."""
    done = requests.where((F.col("agg_id") == cfg.partner)
                          & F.col("processing_status").isin(cfg.success, cfg.failed))
    refs = (done.where(F.col("ref_no").isNotNull())
            .select(C.utc_day("log_date_time").alias("day"), "ref_no").distinct())
    bank_ids = (deduped_all.where(F.col("transaction_id").isNotNull())
                .select(F.col("transaction_id").alias("b_id")).distinct())
    matched = refs.join(bank_ids, refs.ref_no == bank_ids.b_id, "left")
    per_day = (matched.groupBy("day")
               .agg(F.count(F.lit(1)).alias("request_refs"),
                    F.count("b_id").alias("matched_refs")))
    days = done.select(C.utc_day("log_date_time").alias("day")).distinct()
    all_refs = requests.where(F.col("ref_no").isNotNull()).select(
        F.col("ref_no").alias("r_ref")).distinct()
    flagged = daily_bank.join(all_refs, daily_bank.transaction_id == all_refs.r_ref, "left")
    bank_day = (flagged.groupBy(F.col("business_date").alias("b_day"))
                .agg(F.count(F.lit(1)).alias("bank_rows"),
                     F.count_if(F.col("r_ref").isNull()).alias("unmatched_bank_rows")))
    out = (days.join(per_day, "day", "left")
           .join(bank_day, F.col("day") == F.col("b_day"), "left"))
    return out.select("day",
                      F.coalesce("request_refs", F.lit(0)).cast("bigint").alias("request_refs"),
                      F.coalesce("matched_refs", F.lit(0)).cast("bigint").alias("matched_refs"),
                      F.coalesce("bank_rows", F.lit(0)).cast("bigint").alias("bank_rows"),
                      F.coalesce("unmatched_bank_rows", F.lit(0)).cast("bigint")
                      .alias("unmatched_bank_rows"))


# --------------------------------------------------------------------------- open items

def open_items_carry_forward(requests: DataFrame, ledger: DataFrame, topups: DataFrame,
                             cfg: ReconConfig, start: date | None = None,
                             end: date | None = None) -> DataFrame:
    """Open (successful but uncredited) partner deposits at the end of each day.

    An item is open from the UTC day it was opened until the day before it was
    first credited. Instead of testing every item against every day, each item
    adds +1 (and its amount) on its opening day and -1 on its crediting day;
    a running sum of those daily deltas over the period's day spine gives the
    open balance. Openings before the period are counted on its first day.
    """
    start = start or cfg.start
    end = end or cfg.end
    ok = (F.col("agg_id") == cfg.partner) & (F.col("processing_status") == cfg.success)
    items = (requests.where(ok).groupBy("log_id")
             .agg(F.min("log_date_time").alias("opened_at"),
                  C.total(C.zero_filled(F.max("amount"))).alias("amount")))
    credit_times = (ledger.where(F.col("comments") == cfg.credit_comment())
                    .select(F.col("unique_identification_no").alias("id"),
                            F.col("transfer_date").alias("at"))
                    .unionByName(topups.select(F.col("source_tid").alias("id"),
                                               F.col("txn_date_time").alias("at")))
                    .groupBy("id").agg(F.min("at").alias("credited_at")))
    life = items.join(credit_times, items.log_id == credit_times.id, "left").select(
        C.utc_day("opened_at").alias("open_day"), C.utc_day("credited_at").alias("close_day"),
        "amount")
    first = F.lit(start)
    ever_open = F.col("close_day").isNull() | (F.col("close_day") > F.col("open_day"))
    opens = life.select(F.greatest("open_day", first).alias("day"),
                        F.when(ever_open, 1).otherwise(0).alias("d_count"),
                        F.when(ever_open, F.col("amount")).otherwise(0).alias("d_amount"),
                        F.when(F.col("open_day") >= first, 1).otherwise(0).alias("opened"))
    closes = (life.where(F.col("close_day").isNotNull() & (F.col("close_day") > F.col("open_day")))
              .select(F.greatest("close_day", first).alias("day"), F.lit(-1).alias("d_count"),
                      (-F.col("amount")).alias("d_amount"), F.lit(0).alias("opened")))
    deltas = (opens.unionByName(closes).where(F.col("day") <= F.lit(end))
              .groupBy("day")
              .agg(F.sum("d_count").alias("d_count"), F.sum("d_amount").alias("d_amount"),
                   F.sum("opened").alias("opened_count")))
    spark = requests.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    daily = spine.join(deltas, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day",
        F.sum(F.coalesce("d_count", F.lit(0))).over(w).cast("bigint").alias("open_count"),
        C.total(F.sum(F.coalesce("d_amount", F.lit(0))).over(w)).alias("open_amount"),
        F.coalesce("opened_count", F.lit(0)).cast("bigint").alias("opened_count"))


# --------------------------------------------------------------------------- set aside and charges

def bank_quarantine_rows(rows: DataFrame) -> DataFrame:
    """Bank rows of every file that the load sets aside, with what could not be read."""
    q = bank_mis.quarantined(bank_mis.conform(rows))
    return q.select("source_file", "sheet_row", C.file_business_date("source_file")
                    .alias("business_date"), "bad_amount", "bad_date", "transaction_amount",
                    "transaction_date")


def charges_without_credit(ledger: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Card charges posted for a deposit that never received a wallet credit.

    Each charge posting counts once; ``reversed`` tells whether a charge
    reversal was posted for the same deposit.
    """
    credit, charge, reversal = cfg.ledger_comments()
    charges = _credits(ledger, [charge])
    credited = (ledger.where(F.col("comments") == credit)
                .select(F.col("unique_identification_no").alias("c_id")).distinct())
    reversed_ids = (ledger.where(F.col("comments") == reversal)
                    .select(F.col("unique_identification_no").alias("r_id")).distinct())
    open_charges = charges.join(credited, charges.unique_identification_no == credited.c_id,
                                "left_anti")
    return (open_charges.join(reversed_ids,
                              open_charges.unique_identification_no == reversed_ids.r_id, "left")
            .select("ledger_entry_id", "unique_identification_no", "retailer_wallet_id",
                    "transfer_date", "amount_transferred",
                    F.col("r_id").isNotNull().alias("reversed")))
