"""The seven daily reconciliation reports.

Each report is a pure function from input DataFrames to a result DataFrame;
writing is done by the jobs. Column names and order are the reports' own.
Amount totals are decimal(28,2); a missing side of a comparison counts as
zero, except the request amount of the detail report, which stays NULL.

No report uses a cross join: results of at most one row are computed as one
conditional aggregate over the tagged rows of all sources.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators import dedup, joins
from tallyline.operators.topups import accepted_topups
from tallyline.sources import bank_mis

TRACKER_COLUMNS = ["day", "request_count", "success_amount", "failed_amount",
                   "net_request_amount", "ledger_amount", "topup_amount", "credited_amount",
                   "bank_amount", "diff_credited", "diff_bank"]

RECON_COLUMNS = ["log_id", "bank_transaction_id", "txn_date", "client_id", "trans_type", "agg_id",
                 "processing_status", "processing_desc", "topup_status", "topup_reason",
                 "bank_card_no", "request_amount", "ledger_amount", "topup_amount", "bank_amount",
                 "diff_ledger", "diff_topup", "diff_bank"]


def partner_requests(requests: DataFrame, cfg: ReconConfig, start: date | None = None,
                     end: date | None = None) -> DataFrame:
    """The partner's requests (exact code) logged in the period, of every status."""
    cond = F.col("agg_id") == cfg.partner
    if start is not None:
        cond = cond & C.in_days("log_date_time", start, end)
    return requests.where(cond)


def bank_deposits(staged: DataFrame, start: date | None = None,
                  end: date | None = None) -> DataFrame:
    """Deduplicated bank deposits, each business day on its own.

    ``staged`` holds typed bank rows (the staging table's columns). Rows come
    only from files named for a business day of the period; each day's files
    are deduplicated by card and second separately, and a row is kept only when
    its deposit day is its file's business day. A row that arrived in a later
    day's file is therefore not seen by any daily report. Filtering on the
    deposit day before deduplicating is safe: the card-and-second key fixes the day.
    """
    rows = staged if start is None else bank_mis.files_for_days(staged, start, end)
    rows = bank_mis.with_business_date(rows)
    rows = rows.where(C.utc_day("transaction_date") == F.col("business_date"))
    return dedup.dedup_second(rows, scope=["business_date"])


def bank_period_deposits(staged: DataFrame, start: date, end: date) -> DataFrame:
    """Bank rows of the files named in the period, deduplicated together by card and
    second, with the deposit day in the period (the detail report's bank side)."""
    rows = bank_mis.files_for_days(staged, start, end)
    rows = rows.where(C.in_days("transaction_date", start, end))
    return dedup.dedup_second(rows)


# --------------------------------------------------------------------------- detail report

def transaction_recon(requests: DataFrame, ledger: DataFrame, owners: DataFrame,
                      approvals: DataFrame, topups: DataFrame, bank: DataFrame,
                      cfg: ReconConfig, start: date | None = None,
                      end: date | None = None, by_day: bool = False) -> DataFrame:
    """Each partner request of the period against its ledger credits, accepted
    top-ups and the bank's record, with three signed differences.

    Ledger credits with no request survive the full join with NULL ids; bank
    rows and top-ups with no request do not appear. No side is unique on its
    key, so repeats multiply rows; totals must never be taken from this report.

    With ``by_day`` every day of the period is reconciled on its own (each side
    filtered to that day, bank rows from that day's files) and ``report_day``
    leads the columns: the day becomes part of every join key, so all days run
    as one job instead of one job per day.

    Requests, credits and top-ups are each shuffled once, by request id, for their sums and
    for both joins. Top-ups are joined first, as credits without a request can have none.
    """
    start = start or cfg.start
    end = end or cfg.end
    r_keys = ["log_id", "ref_no", "txn_date", "client_id", "agg_id", "processing_status",
              "processing_desc"]
    r = partner_requests(requests, cfg, start, end)
    if by_day:
        r = r.withColumn("r_day", C.utc_day("log_date_time"))
        r_keys = ["r_day"] + r_keys
    r = (r.repartition("log_id", *(["r_day"] if by_day else [])).groupBy(*r_keys)
         .agg(F.sum("amount").alias("request_amount")))

    wallets = owners.where(F.col("ret_wallet_id").isNotNull()).select("retailer_id",
                                                                       "ret_wallet_id")
    credits = ledger.where((F.col("comments") == cfg.credit_comment())
                           & C.in_days("transfer_date", start, end))
    owned = credits.join(wallets, credits.retailer_wallet_id == wallets.ret_wallet_id, "inner")
    ledg = (owned.select(F.col("unique_identification_no").alias("l_id"), C.utc_day("transfer_date").alias("l_day"),
                         "retailer_id", "transfer_date", "trans_type", "amount_transferred")
            .repartition("l_id", *(["l_day"] if by_day else []))
            .groupBy("l_id", "l_day", "retailer_id", "transfer_date", "trans_type")
            .agg(F.sum("amount_transferred").alias("ledger_amount"))
            .select("l_id", "l_day", "ledger_amount"))

    t = accepted_topups(approvals, topups, requests, cfg, start, end, by_day=by_day)
    t = t.select(F.col("log_id").alias("t_log_id"), F.col("amount").alias("topup_amount"),
                 F.col("status").alias("topup_status"), F.col("reason").alias("topup_reason"),
                 "trans_type", *([F.col("day").alias("t_day")] if by_day else []))
    topped, credited = F.col("log_id") == F.col("t_log_id"), F.col("log_id") == F.col("l_id")
    if by_day:
        topped, credited = topped & (F.col("r_day") == F.col("t_day")), credited & (F.col("r_day") == F.col("l_day"))
    rlt = r.join(t, topped, "left").drop("t_log_id", "t_day").join(ledg, credited, "full")
    if by_day:
        rlt = rlt.withColumn("report_day", F.coalesce("r_day", "l_day")).drop("r_day")
    rlt = rlt.drop("l_id", "l_day")

    if by_day:
        b = bank_deposits(bank, start, end).withColumnRenamed("business_date", "b_day")
    else:
        b = bank_period_deposits(bank, start, end)
    b = b.select(F.col("transaction_id").alias("bank_transaction_id"),
                 F.col("cdm_card_num").alias("bank_card_no"),
                 F.col("transaction_amount").alias("bank_amount"),
                 *(["b_day"] if by_day else []))
    rltb = joins.left_join_nullable_key(
        rlt, b, "ref_no", "bank_transaction_id",
        (F.col("report_day") == F.col("b_day")) if by_day else None)

    return rltb.select(
        *(["report_day"] if by_day else []),
        "log_id", "bank_transaction_id", "txn_date", "client_id", "trans_type", "agg_id",
        "processing_status", "processing_desc", "topup_status", "topup_reason", "bank_card_no",
        C.total("request_amount").alias("request_amount"),
        C.total(C.zero_filled("ledger_amount")).alias("ledger_amount"),
        C.total(C.zero_filled("topup_amount")).alias("topup_amount"),
        C.total(C.zero_filled("bank_amount")).alias("bank_amount"),
        C.variance("request_amount", "ledger_amount").alias("diff_ledger"),
        C.variance("request_amount", "topup_amount").alias("diff_topup"),
        C.variance("request_amount", "bank_amount").alias("diff_bank"))


# --------------------------------------------------------------------------- card limits

def card_limits_by_day(requests: DataFrame, cfg: ReconConfig, start: date | None = None,
                       end: date | None = None) -> DataFrame:
    """The card limits report for every day of the period, with a ``day`` column.

    Per day: the smallest and largest amount over the partner's requests of any
    status, the smallest successful ``log_id`` holding each, and the largest
    per-card request count and amount (a NULL card is one card). A day whose
    extreme amount is held only by unsuccessful requests has no row.

    Two aggregation levels, both with map-side partial aggregation: per day and
    card, then per day. The extreme rows are found as the minimum of
    ``(amount, log_id)`` pairs, so no row is joined back and nothing is sorted
    globally; a hot card is already folded to one row per task before the shuffle.
    """
    rows = partner_requests(requests, cfg, start, end).select(
        C.utc_day("log_date_time").alias("day"), "card_no", "amount", "log_id",
        "processing_status")
    ok = (F.col("processing_status") == cfg.success) & F.col("amount").isNotNull()
    per_card = rows.groupBy("day", "card_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("card_amount"),
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
        F.min(F.when(ok, F.struct(F.col("amount").alias("a"), F.col("log_id").alias("id"))))
        .alias("s_lo"),
        F.min(F.when(ok, F.struct((-F.col("amount")).alias("a"), F.col("log_id").alias("id"))))
        .alias("s_hi"))
    per_day = per_card.groupBy("day").agg(
        F.max("n").alias("max_card_count"),
        F.max("card_amount").alias("max_card_amount"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.min("s_lo").alias("s_lo"), F.min("s_hi").alias("s_hi"))
    kept = per_day.where((F.col("s_lo.a") == F.col("lo")) & (-F.col("s_hi.a") == F.col("hi")))
    return kept.select(
        "day",
        F.lit(cfg.service).alias("service"),
        F.lit(cfg.partner_label).alias("partner_label"),
        F.col("s_lo.id").alias("min_log_id"),
        C.money("lo").alias("min_amount"),
        F.col("s_hi.id").alias("max_log_id"),
        C.money("hi").alias("max_amount"),
        F.col("max_card_count").cast("bigint").alias("max_card_count"),
        C.total("max_card_amount").alias("max_card_amount"))


def card_limits_report(requests: DataFrame, cfg: ReconConfig, day: date | None = None) -> DataFrame:
    """The card limits report for one day: at most one row, no ``day`` column."""
    day = day or cfg.day
    return card_limits_by_day(requests, cfg, day, day).drop("day")


# --------------------------------------------------------------------------- summaries

def ledger_summary_by_day(ledger: DataFrame, cfg: ReconConfig, start: date | None = None,
                          end: date | None = None) -> DataFrame:
    """Partner credits, card charges and reversals per day, comment and posting type.

    Amounts are summed as stored (no sign from the posting type), and every row
    counts, including postings loaded twice.
    """
    cond = F.col("comments").isin(*cfg.ledger_comments())
    if start is not None:
        cond = cond & C.in_days("transfer_date", start, end)
    return (ledger.where(cond)
            .groupBy(C.utc_day("transfer_date").alias("day"), "comments", "trans_type")
            .agg(C.total(F.sum("amount_transferred")).alias("amount"),
                 F.count(F.lit(1)).alias("posting_count")))


def ledger_summary(ledger: DataFrame, cfg: ReconConfig, day: date | None = None) -> DataFrame:
    """The ledger summary of one day: partner credits, charges and reversals."""
    day = day or cfg.day
    return ledger_summary_by_day(ledger, cfg, day, day).select("day", "comments", "trans_type",
                                                               "amount")


def topup_summary_by_day(approvals: DataFrame, topups: DataFrame, requests: DataFrame,
                         cfg: ReconConfig, start: date | None = None, end: date | None = None,
                         partner: str | None = None) -> DataFrame:
    """Accepted top-ups per day (each day paired on its own), approval status and
    request partner."""
    pairs = accepted_topups(approvals, topups, requests, cfg, start, end, partner=partner,
                            by_day=True)
    return (pairs.groupBy("day", F.col("status").alias("topup_status"),
                          F.col("reason").alias("topup_reason"))
            .agg(C.total(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("pair_count")))


def topup_summary(approvals: DataFrame, topups: DataFrame, requests: DataFrame,
                  cfg: ReconConfig, day: date | None = None) -> DataFrame:
    """Total of the partner's accepted top-ups for one day."""
    day = day or cfg.day
    pairs = accepted_topups(approvals, topups, requests, cfg, day, day, partner=cfg.partner)
    return (pairs.groupBy(F.col("status").alias("topup_status"),
                          F.col("reason").alias("topup_reason"))
            .agg(C.total(F.sum("amount")).alias("amount"))
            .select("amount", "topup_status", "topup_reason"))


def request_summary_by_day(requests: DataFrame, start: date | None = None,
                           end: date | None = None) -> DataFrame:
    """Request amounts per day, partner code (as stored), status and description."""
    rows = requests if start is None else requests.where(C.in_days("log_date_time", start, end))
    return (rows.groupBy(C.utc_day("log_date_time").alias("day"), "agg_id", "processing_status",
                         "processing_desc")
            .agg(C.total(F.sum("amount")).alias("amount"),
                 F.count(F.lit(1)).alias("request_count")))


def request_summary(requests: DataFrame, cfg: ReconConfig, day: date | None = None) -> DataFrame:
    """The request summary of one day: the partner's amounts by status."""
    day = day or cfg.day
    return (request_summary_by_day(partner_requests(requests, cfg, day, day), day, day)
            .select("day", "amount", "agg_id", "processing_status", "processing_desc"))


def bank_summary_by_day(bank: DataFrame, start: date | None = None,
                        end: date | None = None) -> DataFrame:
    """The bank's deduplicated deposit total for each business day with a file."""
    return (bank_deposits(bank, start, end)
            .groupBy(F.col("business_date").alias("day"))
            .agg(C.total(F.sum("transaction_amount")).alias("amount"),
                 F.count(F.lit(1)).alias("row_count")))


def bank_summary(bank: DataFrame, day: date) -> DataFrame:
    """The bank summary of one day: at most one row."""
    return bank_summary_by_day(bank, day, day).select("amount", "day")


# --------------------------------------------------------------------------- tracker

def tracker_by_day(requests: DataFrame, ledger: DataFrame, approvals: DataFrame,
                   topups: DataFrame, bank: DataFrame, cfg: ReconConfig,
                   start: date | None = None, end: date | None = None) -> DataFrame:
    """Daily control totals for every day with partner requests in the period.

    Every source is filtered by its own timestamp's day. The five sources are
    narrowed to ``(day, source, status, amount)``, unioned, and folded by one
    conditional aggregate per day, so each source is scanned once and only
    partial sums cross the network. Days without partner requests give no row.
    """
    def tag(df, source, day, amount, status=None):
        return df.select(day.alias("day"), F.lit(source).alias("source"),
                         (status if status is not None else F.lit(None).cast("string"))
                         .alias("status"),
                         C.total(amount).alias("amount"))

    req = tag(partner_requests(requests, cfg, start, end), "request",
              C.utc_day("log_date_time"), F.col("amount"), F.col("processing_status"))
    cond = F.col("comments") == cfg.credit_comment()
    if start is not None:
        cond = cond & C.in_days("transfer_date", start, end)
    led = tag(ledger.where(cond), "ledger", C.utc_day("transfer_date"),
              F.col("amount_transferred"))
    top = tag(accepted_topups(approvals, topups, requests, cfg, start, end, by_day=True), "topup",
              F.col("day"), F.col("amount"))
    bank = tag(bank_deposits(bank, start, end), "bank", F.col("business_date"),
               F.col("transaction_amount"))
    rows = req.unionByName(led).unionByName(top).unionByName(bank)

    def sum_of(source, status=None):
        cond = F.col("source") == source
        if status is not None:
            cond = cond & (F.col("status") == status)
        return C.total(F.sum(F.when(cond, F.col("amount"))))

    agg = rows.groupBy("day").agg(
        F.count_if(F.col("source") == "request").alias("request_count"),
        sum_of("request", cfg.success).alias("success_amount"),
        sum_of("request", cfg.failed).alias("failed_amount"),
        sum_of("ledger").alias("ledger"), sum_of("topup").alias("topup"),
        sum_of("bank").alias("bank"))
    agg = agg.where(F.col("request_count") > 0)
    net = C.net_total("success_amount", "failed_amount")
    credited = C.net_total("ledger", "topup")
    return agg.select(
        "day", F.col("request_count").cast("bigint").alias("request_count"),
        "success_amount", "failed_amount",
        net.alias("net_request_amount"),
        C.total(C.zero_filled("ledger")).alias("ledger_amount"),
        C.total(C.zero_filled("topup")).alias("topup_amount"),
        credited.alias("credited_amount"),
        C.total(C.zero_filled("bank")).alias("bank_amount"),
        C.variance("success_amount", credited).alias("diff_credited"),
        C.variance(net, "bank").alias("diff_bank"))


def daily_tracker(requests: DataFrame, ledger: DataFrame, approvals: DataFrame,
                  topups: DataFrame, bank: DataFrame, cfg: ReconConfig,
                  day: date | None = None) -> DataFrame:
    """Daily control totals for one day: at most one row."""
    day = day or cfg.day
    return tracker_by_day(requests, ledger, approvals, topups, bank, cfg, day, day)
