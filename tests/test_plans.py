"""Plan shape: filters reach the Parquet scan, columns are pruned, and no
report runs Python row by row."""

from __future__ import annotations

from tallyline.config import DEFAULT
from tallyline.plans import reports
from tallyline.sources import bank_mis
from tallyline.sources.tables import Tables


def _plan(df) -> str:
    """The formatted physical plan, with every scan's full filter and schema lists."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _tables(spark, root):
    from tallyline import session
    session.prepare(spark)
    return Tables(spark, root)


def test_day_filters_reach_the_scan(spark, sf001):
    t = _tables(spark, sf001)
    plan = _plan(reports.request_summary(t.requests, DEFAULT, DEFAULT.day))
    assert "EqualTo(agg_id,BANK_A)" in plan
    assert "GreaterThanOrEqual(log_date_time" in plan and "LessThan(log_date_time" in plan
    plan = _plan(reports.ledger_summary(t.ledger, DEFAULT, DEFAULT.day))
    assert "GreaterThanOrEqual(transfer_date" in plan and "In(comments" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    t = _tables(spark, sf001)
    plan = _plan(reports.card_limits_report(t.requests, DEFAULT, DEFAULT.day))
    assert "ReadSchema: struct<log_id:string,log_date_time:timestamp,amount:decimal(18,2)," \
           "card_no:string,agg_id:string,processing_status:string>" in plan


def test_reports_have_no_python_and_no_cross_join(spark, sf001):
    t = _tables(spark, sf001)
    staged = bank_mis.stage_rows(t.bank_rows)
    for df in (reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                         staged, DEFAULT),
               reports.tracker_by_day(t.requests, t.ledger, t.approvals, t.topups, staged, DEFAULT),
               reports.card_limits_by_day(t.requests, DEFAULT)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_bank_dedup_limits_before_the_shuffle(spark, sf001):
    from tallyline.operators import dedup
    t = _tables(spark, sf001)
    df = dedup.dedup_second(bank_mis.stage_rows(t.bank_rows))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_bank_rows_are_not_sorted_in_the_tasks_that_read_them(spark, sf001):
    from tallyline.operators import dedup
    t = _tables(spark, sf001)
    plan = dedup.dedup_second(bank_mis.stage_rows(t.bank_rows))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.rsplit("Exchange hashpartitioning", 1)[1]
    assert "Scan parquet" in before_shuffle
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_bank_cells_are_parsed_once_not_in_every_filter(spark, sf001):
    t = _tables(spark, sf001)
    df = reports.bank_deposits(bank_mis.stage_rows(t.bank_rows))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dd-MM-yyyy HH:mm:ss") == 1


def test_references_seen_by_the_bank_are_folded_where_they_are_read(spark, sf001):
    from tallyline.plans import causes
    t = _tables(spark, sf001)
    plan = causes.bank_variance_causes(t.requests, bank_mis.stage_rows(t.bank_rows), DEFAULT)
    aggregates = plan._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [transaction_id")
    assert aggregates == 0


def test_exception_register_sorts_only_after_a_shuffle(spark, sf001):
    from tallyline.operators import dedup
    from tallyline.plans import register
    t = _tables(spark, sf001)
    df = register.exception_register(t.requests, t.ledger, t.approvals, t.topups,
                                     dedup.dedup_second(bank_mis.stage_rows(t.bank_rows)), DEFAULT)
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line]
    assert len(scans) == 5
    for i in scans:
        shuffle = max(k for k in range(i) if "Exchange" in lines[k])
        assert not [line for line in lines[shuffle:i] if "Sort" in line]


def test_redelivered_rows_are_not_gathered_by_file(spark, sf001):
    from tallyline.plans import bank_store
    resends = _tables(spark, sf001).bank_resends
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(bank_store.latest_deliveries(resends))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_file_names_are_taken_apart_once_to_choose_the_days(spark, sf001):
    t = _tables(spark, sf001)
    plan = bank_mis.files_for_days(t.bank_rows, DEFAULT.start, DEFAULT.end)._jdf.queryExecution().optimizedPlan()
    # the name after the last slash is needed twice, the text between its last underscores once
    assert plan.toString().count("substring_index") <= 4


def test_detail_report_shuffles_requests_once_for_sums_and_joins_by_id(spark, sf001):
    t = _tables(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.transaction_recon(t.requests, t.ledger, t.owners, t.approvals, t.topups,
                                         bank_mis.stage_rows(t.bank_rows), DEFAULT)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # of the reference join's left side, only that join's own shuffle lies above the joins by id
    lines = plan.toString().splitlines()
    full = next(i for i, line in enumerate(lines) if "FullOuter" in line)
    requests = next(i for i, line in enumerate(lines) if i > full and "deposit_requests" in line)
    assert sum("Exchange" in line for line in lines[full:requests]) == 1


def test_bank_rows_are_sorted_by_second_before_card(spark, sf001):
    from tallyline.operators import dedup
    t = _tables(spark, sf001)
    plan = dedup.dedup_second(bank_mis.stage_rows(t.bank_rows))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [deposit_second" in plan
