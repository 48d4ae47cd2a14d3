"""One work list of every deposit request that has something wrong with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators import joins


def exception_register(requests: DataFrame, ledger: DataFrame, approvals: DataFrame, topups: DataFrame,
                       deduped_bank: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Every request id with at least one finding, all its findings, and the amounts at stake.

    The findings are those of the exception reports: ``amount`` (credited or reported with
    another amount), ``charged`` (charged but never credited), ``double`` (credited more than
    once), ``failed`` (failed but credited), ``unapproved`` (topped up without approval),
    ``uncredited``, ``unlogged`` (credited without a request) and ``unpaid`` (approved but not
    topped up). Each table is read once: its rows become facts about their request id, all
    facts meet in one aggregation, and every finding is a condition on them. Aggregates with texts
    sort their rows; few rows share an id, so they are shuffled first and sorted once, in tasks
    that do not grow with the files.
    """
    partner = F.col("agg_id") == cfg.partner
    success, failed = F.col("processing_status") == cfg.success, F.col("processing_status") == cfg.failed
    yes = lambda c: F.max(F.coalesce(c, F.lit(False)))
    by_ref = requests.repartition("log_id", "ref_no").groupBy("log_id", "ref_no").agg(
        yes(partner & success).alias("ok"), yes(success).alias("succeeded"), yes(failed).alias("failed"),
        F.min("client_id").alias("client_id"), F.max(F.when(success, F.col("amount"))).alias("success_amount"),
        F.max(F.when(partner & success, F.col("amount"))).alias("asked"))
    reported = (deduped_bank.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.sum("transaction_amount").alias("bank_amount")))
    logged = joins.left_join_nullable_key(by_ref, reported, "ref_no", "transaction_id").select(
        F.col("log_id").alias("id"), F.lit(True).alias("logged"), "ok", "succeeded", "failed", "client_id",
        "success_amount", "asked", "bank_amount")

    credits = [cfg.credit_comment(p) for p in cfg.partners]
    own, charge = F.col("comments") == cfg.credit_comment(), F.col("comments") == cfg.charge_comment()
    posted = (ledger.where(F.col("comments").isin(*credits, cfg.credit_comment(), cfg.charge_comment()))
              .repartition("ledger_entry_id").dropDuplicates(["ledger_entry_id"])
              .select(F.col("unique_identification_no").alias("id"), own.alias("credited"), charge.alias("charged"),
                      F.col("comments").isin(*credits).cast("int").alias("credit_count"),
                      F.when(F.col("comments").isin(*credits), F.col("amount_transferred")).alias("credit_amount"),
                      F.when(own, F.col("amount_transferred")).alias("own_amount")))
    paid = topups.select(F.col("source_tid").alias("id"), F.lit(1).alias("topup_count"), F.col("amount").alias("topup_amount"))
    approved = approvals.where(F.col("status") == cfg.accepted).select(
        F.col("identificationnumber").alias("id"), F.lit(True).alias("approved"))

    facts = logged
    for source in (posted, paid, approved):
        facts = facts.unionByName(source, allowMissingColumns=True)
    flags = ["logged", "ok", "succeeded", "failed", "credited", "charged", "approved"]
    sums = ["bank_amount", "credit_count", "credit_amount", "own_amount", "topup_count", "topup_amount"]
    items = facts.repartition("id").groupBy("id").agg(
        *[yes(F.col(c)).alias(c) for c in flags], *[C.total(C.zero_filled(F.sum(c))).alias(c) for c in sums],
        F.min("client_id").alias("client_id"),
        *[C.total(C.zero_filled(F.max(c))).alias(c) for c in ("success_amount", "asked")])

    marked, topped = C.has_marker("id", cfg.id_marker), F.col("topup_count") > 0
    times = F.col("credit_count") + F.col("topup_count")
    other_amount = (F.col("own_amount") + F.col("topup_amount") != F.col("asked")) | (F.col("bank_amount") != F.col("asked"))
    findings: dict[str, Column] = {
        "amount": F.col("ok") & other_amount,
        "charged": F.col("charged") & ~F.col("credited"),
        "double": F.col("logged") & (times >= 2),
        "failed": F.col("failed") & ~F.col("succeeded") & (times > 0),
        "unapproved": topped & marked & ~F.col("approved"),
        "uncredited": F.col("ok") & ~F.col("credited") & ~(topped & F.col("approved")),
        "unlogged": F.col("credited") & ~F.col("logged"),
        "unpaid": F.col("approved") & marked & ~topped,
    }
    found = F.filter(F.array(*[F.when(test, name) for name, test in findings.items()]), lambda f: f.isNotNull())
    return (items.withColumn("findings", found).where(F.size("findings") > 0)
            .select(F.col("id").alias("log_id"), "findings", "client_id", "success_amount",
                    C.total(F.col("credit_amount") + F.col("topup_amount")).alias("credited_amount")))
