"""Per-agent views: daily reconciliation, monthly wallet statements and the
clusters of agents that share deposit cards or wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators.graph import WorkArea, min_label_components


def _owned_pairs(owners: DataFrame) -> DataFrame:
    """Distinct (agent, wallet) ownership pairs with a wallet."""
    return (owners.where(F.col("ret_wallet_id").isNotNull())
            .select("retailer_id", "ret_wallet_id").distinct())


def agent_daily_recon(requests: DataFrame, ledger: DataFrame, owners: DataFrame,
                      approvals: DataFrame, topups: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Per agent and day: successful partner deposits against the wallet credits
    and accepted top-ups of that agent, to find who is behind a daily variance.

    The three sources are tagged and folded by one aggregate keyed by agent and
    day; the agent with a tenth of all rows is pre-aggregated map-side before
    the shuffle, so its key never concentrates raw rows in one task.
    """
    req = (requests.where(F.col("agg_id") == cfg.partner)
           .select("client_id", C.utc_day("log_date_time").alias("day"),
                   F.lit("request").alias("source"), F.col("processing_status").alias("status"),
                   C.total("amount").alias("amount")))
    credits = (ledger.where(F.col("comments") == cfg.credit_comment())
               .dropDuplicates(["ledger_entry_id"]))
    pairs = _owned_pairs(owners)
    led = (credits.join(pairs, credits.retailer_wallet_id == pairs.ret_wallet_id, "inner")
           .select(F.col("retailer_id").alias("client_id"), C.utc_day("transfer_date").alias("day"),
                   F.lit("ledger").alias("source"), F.lit(None).cast("string").alias("status"),
                   C.total("amount_transferred").alias("amount")))
    appr = (approvals.where((F.col("status") == cfg.accepted)
                            & C.has_marker("identificationnumber", cfg.id_marker))
            .distinct()
            .select("identificationnumber", "client_id",
                    C.utc_day("txn_date_time").alias("a_day")))
    paid = topups.select("source_tid", "amount", C.utc_day("txn_date_time").alias("t_day"))
    top = (appr.join(paid, (appr.identificationnumber == paid.source_tid)
                     & (appr.a_day == paid.t_day), "inner")
           .select("client_id", F.col("a_day").alias("day"), F.lit("topup").alias("source"),
                   F.lit(None).cast("string").alias("status"), C.total("amount").alias("amount")))
    rows = req.unionByName(led).unionByName(top)

    def zsum(source, status=None):
        cond = F.col("source") == source
        if status is not None:
            cond = cond & (F.col("status") == status)
        return C.total(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)))

    agg = (rows.groupBy("client_id", "day")
           .agg(F.count_if(F.col("source") == "request").alias("request_count"),
                zsum("request", cfg.success).alias("success_amount"),
                zsum("ledger").alias("ledger_amount"), zsum("topup").alias("topup_amount"))
           .where(F.col("request_count") > 0))
    return agg.select("client_id", "day", F.col("request_count").cast("bigint"),
                      "success_amount", "ledger_amount", "topup_amount",
                      C.total(F.col("success_amount") - F.col("ledger_amount")
                              - F.col("topup_amount")).alias("diff"))


def agent_monthly_statement(ledger: DataFrame, owners: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Per agent and month: the partner's deposit credits, card charges and charge
    reversals posted to the agent's wallets."""
    credit, charge, reversal = cfg.ledger_comments()
    posts = (ledger.where(F.col("comments").isin(credit, charge, reversal))
             .dropDuplicates(["ledger_entry_id"]))
    pairs = _owned_pairs(owners)
    owned = posts.join(pairs, posts.retailer_wallet_id == pairs.ret_wallet_id, "inner")

    def zsum(comment):
        return C.total(F.coalesce(F.sum(F.when(F.col("comments") == comment,
                                               F.col("amount_transferred"))), F.lit(0)))

    agg = (owned.groupBy("retailer_id", C.month_start(C.utc_day("transfer_date")).alias("month"))
           .agg(zsum(credit).alias("credit_amount"), zsum(charge).alias("charge_amount"),
                zsum(reversal).alias("reversal_amount"),
                F.count(F.lit(1)).alias("posting_count")))
    return agg.select("retailer_id", "month", "credit_amount", "charge_amount", "reversal_amount",
                      C.total(F.col("credit_amount") - F.col("charge_amount")
                              + F.col("reversal_amount")).alias("net_amount"),
                      F.col("posting_count").cast("bigint"))


def agent_card_clusters(requests: DataFrame, owners: DataFrame, work: WorkArea) -> DataFrame:
    """Connected clusters of agents linked through shared cards or wallets.

    Nodes are agents, cards and wallets (kept apart by a type prefix); a
    request row links its agent and card, an ownership row its agent and
    wallet. Each agent gets the smallest agent id of its cluster and the
    cluster's distinct agent, card and wallet counts.
    """
    a = F.lit("a|")
    card_edges = (requests.where(F.col("card_no").isNotNull())
                  .select(F.concat(a, "client_id").alias("src"),
                          F.concat(F.lit("c|"), "card_no").alias("dst")).distinct())
    wallet_edges = (owners.where(F.col("ret_wallet_id").isNotNull())
                    .select(F.concat(a, "retailer_id").alias("src"),
                            F.concat(F.lit("w|"), "ret_wallet_id").alias("dst")).distinct())
    edges = card_edges.unionByName(wallet_edges)
    agents = (requests.select(F.col("client_id").alias("agent_id"))
              .unionByName(owners.select(F.col("retailer_id").alias("agent_id")))
              .where(F.col("agent_id").isNotNull()).distinct())
    seeds = (agents.select(F.concat(a, "agent_id").alias("node"), F.col("agent_id").alias("label"))
             .unionByName(edges.select(F.col("dst").alias("node"),
                                       F.lit(None).cast("string").alias("label")).distinct()))
    labels = min_label_components(edges, seeds, work, label_node=lambda c: F.concat(a, c))
    kind = F.substring("node", 1, 1)
    sizes = (labels.groupBy(F.col("label").alias("cluster_id"))
             .agg(F.count_if(kind == "a").alias("cluster_agents"),
                  F.count_if(kind == "c").alias("cluster_cards"),
                  F.count_if(kind == "w").alias("cluster_wallets")))
    members = labels.where(kind == "a").select(F.expr("substring(node, 3)").alias("agent_id"),
                                               F.col("label").alias("cluster_id"))
    return members.join(sizes, "cluster_id", "inner").select(
        "agent_id", "cluster_id", F.col("cluster_agents").cast("bigint"),
        F.col("cluster_cards").cast("bigint"), F.col("cluster_wallets").cast("bigint"))


def agent_variance_ranking(daily: DataFrame, cfg: ReconConfig) -> DataFrame:
    """The agents whose deposits and credits disagree the most over the period.

    Sums each agent's daily reconciliation over the period and ranks agents by
    the size of the net difference (largest first, then agent id). A top-k:
    every task keeps its own best ``cfg.top_agents`` before one merge, and the
    rank is numbered over those survivors only.
    """
    rows = daily.where(F.col("day").between(F.lit(cfg.start), F.lit(cfg.end)))
    per_agent = (rows.groupBy("client_id")
                 .agg(F.count(F.lit(1)).alias("days"),
                      C.total(F.sum("success_amount")).alias("success_amount"),
                      C.total(F.sum(F.col("ledger_amount") + F.col("topup_amount")))
                      .alias("credited_amount"),
                      C.total(F.sum("diff")).alias("diff")))
    order = [F.abs("diff").desc(), F.col("client_id").asc()]
    top = per_agent.orderBy(*order).limit(cfg.top_agents)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "client_id", F.col("days").cast("bigint"), "success_amount",
                      "credited_amount", "diff")
