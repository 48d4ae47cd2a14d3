"""Reruns, restarts and replays: every written table ends up the same."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

import oracle
from tallyline.config import DEFAULT
from tallyline.plans import daily, history, jobs
from tallyline.plans.sql import reference_sql
from tallyline.sinks import tables
from tallyline.streaming import io
from tallyline.streaming import jobs as streams


def _rows(df):
    return oracle.spark_rows(df)


def test_daily_run_twice_gives_the_same_tables(spark, out_dir, sf001):
    first = _rows(jobs.daily_recon_run(spark, sf001))
    written = {t: _rows(tables.stored(spark, f"{out_dir}/{t}")) for t in
              (daily.DETAIL, daily.CARD_LIMITS, daily.LEDGER_SUMMARY, daily.TOPUP_SUMMARY,
               daily.REQUEST_SUMMARY, daily.BANK_SUMMARY, daily.STAGING)}
    assert _rows(jobs.daily_recon_run(spark, sf001)) == first
    for t, want in written.items():
        assert _rows(tables.stored(spark, f"{out_dir}/{t}")) == want, t


def test_empty_report_replaces_the_previous_day(spark, out_dir, sf001):
    jobs.card_limits_report(spark, sf001)
    assert tables.stored(spark, f"{out_dir}/{daily.CARD_LIMITS}").count() == 1
    # a day without requests has no limits row; the table must become empty
    cfg = DEFAULT.for_day(date(2024, 2, 15))
    assert jobs.card_limits_report(spark, sf001, cfg).count() == 0
    assert tables.stored(spark, f"{out_dir}/{daily.CARD_LIMITS}").count() == 0


def test_history_continues_a_stopped_run_and_redoes_a_finished_one(spark, out_dir):
    path, days = f"{out_dir}/history", [date(2024, 1, d) for d in range(1, 5)]
    asked, value = [], 1

    def build(pending):
        asked.append(pending)
        return spark.createDataFrame([(d, value) for d in pending], "day date, value int")

    def stop(pending):
        raise RuntimeError("stopped")

    history.write_days(spark, path, days, "day", build)
    value = 2  # corrected input: a later run must bring it in, once per day
    with pytest.raises(RuntimeError):
        history.write_days(spark, path, days, "day", stop)
    tables.replace_days(build(days[:2]), path, "day", days[:2])
    assert sorted(map(tuple, history.write_days(spark, path, days, "day", build).collect())) == [(d, 2) for d in days]
    assert asked == [days, days[:2], days[2:]]
    history.write_days(spark, path, days, "day", build)
    assert asked[-1] == days


def test_tracker_history_rerun_changes_nothing(spark, out_dir, sf001):
    full = _rows(jobs.tracker_history_append(spark, sf001))
    assert _rows(jobs.tracker_history_append(spark, sf001)) == full


def test_half_written_snapshot_is_ignored(spark, out_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)]]):
        io.batch_writer(f"{out_dir}/data")(spark.createDataFrame(rows, schema), batch)
    os.makedirs(f"{out_dir}/snapshots/upto=1/_temporary")
    view = io.current_view(spark, out_dir, schema, ["k"])
    assert sorted(map(tuple, view.collect())) == [("a", 2), ("b", 1)]


def test_detail_partition_is_replaced_not_appended(spark, out_dir, sf001):
    from dataclasses import replace
    one = replace(DEFAULT, start=date(2024, 1, 5), end=date(2024, 1, 5))
    first = _rows(jobs.recon_detail_daily_overwrite(spark, sf001, one))
    from tallyline import session
    path = session.table_path(spark, "recon_detail_daily", sf001)
    # rewriting the day (no resume) must replace, never duplicate
    t = jobs._tables(spark, sf001)
    from tallyline.plans import reports
    from tallyline.sources import bank_mis
    staged = bank_mis.stage_rows(t.bank_rows)

    def build(days):
        return reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                         staged, DEFAULT, min(days), max(days), by_day=True)

    again = history.write_days(spark, path, [date(2024, 1, 5)], "report_day", build, resume=False)
    assert _rows(again) == first


def _split_table(src_dir, name, parts, dst):
    """Copies a table as ``parts`` files of interleaved rows, so a stream sees
    several batches in no particular order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    idx = list(range(table.num_rows))
    for k in range(parts):
        chunk = table.take([i for i in idx if i % parts == k])
        pq.write_table(chunk, os.path.join(dst, f"{name}.parquet", f"part-{parts - k:03d}.parquet"))


def test_stream_picks_up_new_files_after_a_restart(spark, out_dir, sf001):
    src = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(os.path.join(sf001, "deposit_requests.parquet"))
    folder = os.path.join(src, "deposit_requests.parquet")
    os.makedirs(folder)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "a.parquet"))
    streams.stream_agent_daily_totals(spark, src)
    pq.write_table(table.slice(half), os.path.join(folder, "b.parquet"))
    got = _rows(streams.stream_agent_daily_totals(spark, src))
    con = oracle.duck(sf001)
    assert got == oracle.sql_rows(con, reference_sql("stream_agent_daily_totals"))


def test_stateful_jobs_keep_inputs_apart(spark, out_dir, sf001, odd_dir):
    """Progress kept for one input folder is never resumed against another."""
    a = _rows(jobs.tracker_history_append(spark, sf001))
    b = _rows(jobs.tracker_history_append(spark, odd_dir))
    con = oracle.duck(odd_dir)
    assert b == oracle.sql_rows(con, reference_sql("tracker_history_append"))
    assert a != b


def test_partitions_are_written_without_storing_the_result_first(spark, out_dir, monkeypatch):
    path, days = f"{out_dir}/days", [date(2024, 1, 1), date(2024, 1, 2)]
    rows = lambda *values: spark.createDataFrame(values, "day date, value int")

    def refuse(*args):
        raise AssertionError("the result was stored")

    monkeypatch.setattr(type(rows((days[0], 1))), "persist", refuse)
    tables.replace_days(rows((days[0], 1), (days[1], 1)), path, "day", days)
    tables.replace_days(rows((days[0], 2)), path, "day", days)
    assert [tuple(r) for r in spark.read.parquet(path).select("day", "value").collect()] == [(days[0], 2)]
    tables.replace_days(rows((days[0], 2)).where("value > 2"), path, "day", days)
    assert spark.read.schema("value int, day date").parquet(path).count() == 0
