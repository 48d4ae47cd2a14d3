"""Streaming versions of the reconciliation jobs.

Each job reads its tables as streams, keeps its progress in a checkpoint under
the output folder, and returns the current result once everything available
has been processed. A restart resumes from the checkpoint: rows already
counted are never counted again and no row is lost.

Running aggregates use Spark's state store (update mode) and write changed
keys only. Results that need the deterministic choices of the batch reports
(which duplicate bank row survives, which top-ups pair with which approvals)
land the new rows in day-partitioned tables and recompute only the days a
micro-batch touched, so every batch costs in proportion to its own days.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import session
from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions import columns as C
from tallyline.operators import dedup
from tallyline.plans import exceptions, reports
from tallyline.sinks import tables as sinks
from tallyline.sources import bank_mis
from tallyline.streaming.io import (BATCH, batch_writer, current_view, read_batches,
                                    run_available, stream_dir, stream_table)


def _prepare(spark: SparkSession) -> None:
    session.prepare(spark)


# --------------------------------------------------------------------------- running totals

def request_stream_daily_totals(spark: SparkSession, root: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Request totals per day, partner code, status and description, kept up to
    date as request rows arrive; late-logged rows are never dropped."""
    _prepare(spark)
    base = stream_dir(spark, "request_daily_totals", root)
    rows = stream_table(spark, root, "deposit_requests", max_files_per_trigger)
    totals = (rows.groupBy(C.utc_day("log_date_time").alias("day"), "agg_id", "processing_status",
                           "processing_desc")
              .agg(C.total(F.sum("amount")).alias("amount"),
                   F.count(F.lit(1)).alias("request_count")))
    run_available(totals.writeStream.outputMode("update").foreachBatch(batch_writer(base + "/data"))
                  .option("checkpointLocation", base + "/_checkpoint"))
    keys = ["day", "agg_id", "processing_status", "processing_desc"]
    return current_view(spark, base, totals.schema, keys)


def stream_agent_daily_totals(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-agent daily totals of the main partner's deposits. Partial
    aggregation before the state store folds the busiest agent's rows per task."""
    _prepare(spark)
    base = stream_dir(spark, "agent_daily_totals", root)
    rows = stream_table(spark, root, "deposit_requests", max_files_per_trigger)
    ok = F.col("processing_status") == cfg.success
    totals = (rows.where(F.col("agg_id") == cfg.partner)
              .groupBy("client_id", C.utc_day("log_date_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("request_count"),
                   F.count_if(ok).alias("success_count"),
                   C.total(F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)))
                   .alias("success_amount")))
    run_available(totals.writeStream.outputMode("update").foreachBatch(batch_writer(base + "/data"))
                  .option("checkpointLocation", base + "/_checkpoint"))
    return current_view(spark, base, totals.schema, ["client_id", "day"])


# --------------------------------------------------------------------------- bank rows

def bank_mis_stream_ingest(spark: SparkSession, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stages bank rows as they land, setting unreadable rows aside; the
    checkpoint guarantees a landed file is loaded once, also after a restart."""
    _prepare(spark)
    base = stream_dir(spark, "bank_ingest", root)
    conformed = bank_mis.conform(stream_table(spark, root, "bank_mis_rows", max_files_per_trigger))

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        bank_mis.staged(df).write.mode("overwrite").parquet(
            f"{base}/staged/{BATCH}={batch_id}")
        bank_mis.quarantined(df).write.mode("overwrite").parquet(
            f"{base}/quarantine/{BATCH}={batch_id}")
        df.unpersist()

    run_available(conformed.writeStream.foreachBatch(write)
                  .option("checkpointLocation", base + "/_checkpoint"))
    staged_schema = bank_mis.staged(conformed).schema
    return read_batches(spark, base + "/staged", staged_schema).drop(BATCH)


def stream_bank_dedup(spark: SparkSession, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drops resent bank rows on the fly: the first row seen per card and second.

    The deposit second is the event time; its watermark lets the state of a
    card-second be dropped once it is more than three days old, the bank's largest delay.
    """
    _prepare(spark)
    base = stream_dir(spark, "bank_dedup", root)
    staged = bank_mis.staged(bank_mis.conform(
        stream_table(spark, root, "bank_mis_rows", max_files_per_trigger)))
    firsts = (staged.withColumn("deposit_second", dedup.deposit_second())
              .withWatermark("deposit_second", "3 days 1 second")
              .dropDuplicates(["cdm_card_num", "deposit_second"])
              .select("cdm_card_num", "deposit_second", "transaction_id", "transaction_amount",
                      "transaction_date"))
    run_available(firsts.writeStream.outputMode("append").foreachBatch(batch_writer(base + "/data"))
                  .option("checkpointLocation", base + "/_checkpoint"))
    return read_batches(spark, base + "/data", firsts.schema).drop(BATCH)


# --------------------------------------------------------------------------- landed days

class TakingTurns:
    """Calls ``work(days)`` for several streams, one call at a time.

    Days that arrive while a call runs wait together and are worked off by the next call, so
    streams that land at the same time share it. ``call`` returns once its days are done; if a
    call fails, its days wait again.
    """

    def __init__(self, work):
        self.work, self.waiting = work, set()
        self.turn, self.guard = threading.Lock(), threading.Lock()

    def call(self, days: list) -> None:
        with self.guard:
            self.waiting |= set(days)
        with self.turn:
            with self.guard:
                todo, self.waiting = self.waiting, set()
            if not todo:
                return
            try:
                self.work(sorted(todo))
            except BaseException:
                with self.guard:
                    self.waiting |= todo
                raise


def _landing_writer(path: str, after_batch=None, extra_days=None):
    """foreachBatch function appending each micro-batch to a landing table
    partitioned by ``day`` (and batch, for idempotent replays), then calling
    ``after_batch(days)`` with the days the batch touched (plus
    ``extra_days(batch)``, days it affects indirectly). The day list is one
    small collect of distinct days."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        df.write.mode("overwrite").partitionBy("day").parquet(f"{path}/{BATCH}={batch_id}")
        if after_batch is not None:
            days = {r.day for r in df.select("day").distinct().collect()}
            if extra_days is not None:
                days |= set(extra_days(df))
            days = sorted(d for d in days if d is not None)
            if days:
                after_batch(days)
        df.unpersist()
    return write


def _land(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
          after_batch=None, extra_days=None) -> None:
    """Runs one landing stream over everything available now."""
    run_available(stream.writeStream.foreachBatch(_landing_writer(path, after_batch, extra_days))
                  .option("checkpointLocation", checkpoint))


def _landed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    schema = T.StructType([f for f in like.schema.fields if f.name != "day"]
                          + [T.StructField("day", T.DateType())])
    p = read_batches(spark, path, schema)
    return p.drop(BATCH)


def _replace_days(df: DataFrame, path: str, days: list) -> None:
    """Replaces the result partitions of ``days``; a day without result rows gets
    an empty partition, so rows it had before are withdrawn."""
    sinks.replace_days(df, path, "day", days)


def stream_daily_tracker(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily control totals, maintained from five streaming sources.

    Each source lands its new rows in a table partitioned by the day its
    timestamp belongs to (bank rows by their file's business date). After each
    micro-batch the tracker rows of the days that batch touched are recomputed
    from the landed rows and replace those days' partitions of the tracker.
    Once every source has been read the tracker equals the batch backfill.
    """
    _prepare(spark)
    base = stream_dir(spark, "daily_tracker", root)
    out = base + "/tracker"
    sources = {
        "deposit_requests": C.utc_day("log_date_time"),
        "wallet_ledger": C.utc_day("transfer_date"),
        "limit_approvals": C.utc_day("txn_date_time"),
        "limit_topups": C.utc_day("txn_date_time"),
    }
    like = {n: spark.createDataFrame([], stream_table(spark, root, n).schema)
            .withColumn("day", d) for n, d in sources.items()}
    bank_like = bank_mis.staged(bank_mis.conform(
        spark.createDataFrame([], stream_table(spark, root, "bank_mis_rows").schema)))
    like["bank_mis_rows"] = bank_like.withColumn("day", C.file_business_date("source_file"))

    def recompute(days):
        landed = {n: _landed(spark, f"{base}/landed/{n}", like[n]) for n in like}
        requests = landed["deposit_requests"].drop("day")
        lo, hi = min(days), max(days)
        rows = reports.tracker_by_day(requests, landed["wallet_ledger"].drop("day"),
                                      landed["limit_approvals"].drop("day"),
                                      landed["limit_topups"].drop("day"),
                                      landed["bank_mis_rows"].drop("day"), cfg, lo, hi)
        _replace_days(rows.where(F.col("day").isin(*days)), out, days)

    def topup_days_of(requests: DataFrame) -> list:
        # a request landing late changes the accepted top-ups of the days they were paid
        paid = _landed(spark, f"{base}/landed/limit_topups", like["limit_topups"])
        hit = paid.join(requests.select("log_id"), paid.source_tid == requests.log_id, "left_semi")
        return [r.day for r in hit.select("day").distinct().collect()]

    # the five sources stream side by side; day recomputes take turns and are shared
    turns = TakingTurns(recompute)
    streams = {name: stream_table(spark, root, name, max_files_per_trigger).withColumn("day", day)
               for name, day in sources.items()}
    streams["bank_mis_rows"] = bank_mis.staged(bank_mis.conform(
        stream_table(spark, root, "bank_mis_rows", max_files_per_trigger))).withColumn(
        "day", C.file_business_date("source_file"))
    running = []
    for name, stream in streams.items():
        extra = topup_days_of if name == "deposit_requests" else None
        writer = _landing_writer(f"{base}/landed/{name}", turns.call, extra)
        running.append(stream.writeStream.foreachBatch(writer)
                       .option("checkpointLocation", f"{base}/_checkpoint/{name}")
                       .trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()
    schema = T.StructType([f for f in _tracker_schema(spark, like, cfg).fields if f.name != "day"]
                          + [T.StructField("day", T.DateType())])
    return _read_or_empty(spark, out, schema).select(*reports.TRACKER_COLUMNS)


def _tracker_schema(spark: SparkSession, like: dict, cfg: ReconConfig) -> T.StructType:
    return reports.tracker_by_day(like["deposit_requests"].drop("day"),
                                  like["wallet_ledger"].drop("day"),
                                  like["limit_approvals"].drop("day"),
                                  like["limit_topups"].drop("day"),
                                  like["bank_mis_rows"].drop("day"), cfg).schema


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hp):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_unmatched_bank_rows(spark: SparkSession, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Flags bank deposits no request reference matches, as both streams arrive.

    Bank rows land by deposit day, request references by their own batch.
    After a bank batch, its deposit days are re-flagged; after a request batch,
    only the days holding a flagged row that one of the new references matches
    are re-flagged. A flag is thereby withdrawn as soon as its request arrives.
    """
    _prepare(spark)
    base = stream_dir(spark, "unmatched_bank_rows", root)
    out = base + "/flags"
    bank_like = bank_mis.staged(bank_mis.conform(
        spark.createDataFrame([], stream_table(spark, root, "bank_mis_rows").schema))
    ).withColumn("day", C.utc_day("transaction_date"))
    ref_schema = T.StructType([T.StructField("ref_no", T.StringType())])
    flag_cols = ["source_file", "sheet_row", "cdm_card_num", "transaction_id",
                 "transaction_amount", "transaction_date"]
    flag_like = bank_like.select(*flag_cols, "day")

    def flag_days(days):
        bank = _landed(spark, f"{base}/landed/bank", bank_like).where(F.col("day").isin(*days))
        refs = read_batches(spark, f"{base}/landed/refs", ref_schema).drop(BATCH)
        deduped = dedup.dedup_second(bank.drop("day"))
        flags = exceptions.unmatched_bank_deposits(deduped, refs)
        _replace_days(flags.withColumn("day", C.utc_day("transaction_date")), out, days)

    bank = bank_mis.staged(bank_mis.conform(
        stream_table(spark, root, "bank_mis_rows", max_files_per_trigger)))
    _land(spark, bank.withColumn("day", C.utc_day("transaction_date")), f"{base}/landed/bank",
          f"{base}/_checkpoint/bank", flag_days)

    def on_refs(df: DataFrame, batch_id: int) -> None:
        df = df.where(F.col("ref_no").isNotNull()).select("ref_no").distinct().persist()
        df.write.mode("overwrite").parquet(f"{base}/landed/refs/{BATCH}={batch_id}")
        current = _read_or_empty(spark, out, flag_like.schema)
        hit = current.join(df, current.transaction_id == df.ref_no, "left_semi")
        days = sorted(r.day for r in hit.select("day").distinct().collect())
        if days:
            flag_days(days)
        df.unpersist()

    reqs = stream_table(spark, root, "deposit_requests", max_files_per_trigger)
    run_available(reqs.select("ref_no").writeStream.foreachBatch(on_refs)
                  .option("checkpointLocation", f"{base}/_checkpoint/refs"))
    return _read_or_empty(spark, out, flag_like.schema).select(*flag_cols)


# --------------------------------------------------------------------------- credit matching

def stream_credit_matching(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Matches successful partner requests with wallet credits posted within the
    credit window after them, as both logs stream in.

    The logs are joined as streams on the request id and the window. Each has a watermark of
    its own and the slower one counts, so a log that runs ahead of the other loses nothing;
    Spark drops a row from the join's state once no partner can follow it. Requests also land
    in a table, which gives those without a credit and the first time each was logged: a
    request that is logged again later keeps its first window.
    """
    _prepare(spark)
    base, window = stream_dir(spark, "credit_matching", root), F.expr(f"INTERVAL {cfg.credit_window_hours} HOURS")
    delay = f"{cfg.credit_window_hours} hours"
    asked = (stream_table(spark, root, "deposit_requests", max_files_per_trigger)
             .where((F.col("agg_id") == cfg.partner) & (F.col("processing_status") == cfg.success))
             .select("log_id", F.col("log_date_time").alias("logged_at")))
    posted = (stream_table(spark, root, "wallet_ledger", max_files_per_trigger)
              .where(F.col("comments") == cfg.credit_comment())
              .select(F.col("unique_identification_no").alias("credited_id"), "ledger_entry_id", "transfer_date",
                      "amount_transferred"))
    within = ((F.col("log_id") == F.col("credited_id")) & (F.col("transfer_date") >= F.col("logged_at"))
              & (F.col("transfer_date") <= F.col("logged_at") + window))
    matched = (asked.withWatermark("logged_at", delay).join(posted.withWatermark("transfer_date", delay), within)
               .select("log_id", "logged_at", "ledger_entry_id", "amount_transferred"))
    running = [rows.writeStream.outputMode("append").foreachBatch(batch_writer(f"{base}/{name}"))
               .option("checkpointLocation", f"{base}/_checkpoint_{name}").trigger(availableNow=True).start()
               for name, rows in (("requests", asked), ("matches", matched))]
    for query in running:
        query.awaitTermination()
    # one shuffle brings all that is known of a request together; its earliest window counts
    known = (read_batches(spark, f"{base}/requests", asked.schema)
             .unionByName(read_batches(spark, f"{base}/matches", matched.schema), allowMissingColumns=True)
             .repartition("log_id").dropDuplicates(["log_id", "logged_at", "ledger_entry_id"]))
    windows = known.groupBy("log_id", "logged_at").agg(F.count("ledger_entry_id").alias("n"),
                                                       F.sum("amount_transferred").alias("amount"))
    first = windows.groupBy("log_id").agg(F.min(F.struct("logged_at", "n", "amount")).alias("first"))
    return first.select("log_id", "first.logged_at", F.col("first.n").alias("matched_postings"),
                        C.total(C.zero_filled("first.amount")).alias("matched_amount"))
