"""Month-end work on small tables whose results were worked out by hand, and on the sample
tables against the reports they build on. All rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from tallyline import schemas
from tallyline.config import DEFAULT
from tallyline.plans import balances, bank_store, causes, jobs, month_close, settlements
from tallyline.plans.sql import reference_sql
from tallyline.sinks import tables
from tallyline.sources import bank_mis

T0 = datetime(2024, 1, 10, 9, 0, 0)
DAY = timedelta(days=1)
CREDIT = "Wallet credit by BANK_A deposit card"


def money(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"))


def request(log_id, at, amount="100", status="S", partner="BANK_A", ref=None):
    return (log_id, ref, at.date(), at, amount and money(amount), "C1", "K1", partner, status, "ok", "CR")


def posting(entry, log_id, at, amount="100", kind="CR", wallet="W1", comment=CREDIT):
    return (entry, log_id, wallet, at, money(amount), kind, comment)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# ------------------------------------------------------------------ publishing

def test_tables_appear_together_or_not_at_all(spark, out_dir):
    good = lambda n: spark.range(n).withColumn("ledger_amount", F.lit(1)).withColumn("diff_credited", F.lit(2))
    first = month_close.publish_month({"detail": good(3), "tracker": good(2)}, out_dir)
    assert rows_of(first) == [("detail", 3, money(3)), ("tracker", 2, money(4))]
    failing = good(5).withColumn("diff_credited", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        month_close.publish_month({"detail": good(9), "tracker": failing}, out_dir)
    assert [tables.stored(spark, f"{out_dir}/{name}").count() for name in ("detail", "tracker")] == [3, 2]
    month_close.publish_month({"detail": good(0), "tracker": good(1)}, out_dir)
    assert [tables.stored(spark, f"{out_dir}/{name}").count() for name in ("detail", "tracker")] == [0, 1]
    tables.overwrite(good(7), f"{out_dir}/other")
    assert tables.stored(spark, f"{out_dir}/tracker").count() == 1
    with pytest.raises(FileNotFoundError):
        tables.stored(spark, f"{out_dir}/unknown")


def test_month_close_counts_what_the_single_reports_hold(spark, out_dir, sf001):
    got = {r.report: (r.row_count, r.control_amount) for r in jobs.month_close_run(spark, sf001).collect()}
    assert {r.report: (r.row_count, r.control_amount) for r in jobs.month_close_run(spark, sf001).collect()} == got
    singles = {"detail": jobs.recon_detail_by_day, "tracker": jobs.tracker_backfill, "partners": jobs.monthly_rollup,
               "agents": jobs.agent_monthly_statement, "statement": jobs.statement_variance, "exceptions": jobs.exception_register}
    for name, job in singles.items():
        df = job(spark, sf001)
        if "day" in df.columns:
            df = df.where(F.col("day").between("2024-01-01", "2024-01-31"))
        if "month" in df.columns:
            df = df.where(F.col("month") == "2024-01-01")
        amount = df.agg(F.sum(month_close.CONTROL[name])).first()[0]
        assert got[name] == (df.count(), amount), name


def test_register_is_the_union_of_the_exception_reports(spark, odd_dir):
    want = defaultdict(set)
    for job, column, finding in [
            (jobs.missing_credit_requests, "log_id", "uncredited"), (jobs.double_credited_requests, "log_id", "double"),
            (jobs.failed_but_credited, "log_id", "failed"), (jobs.amount_mismatch_requests, "log_id", "amount"),
            (jobs.ledger_only_credits, "unique_identification_no", "unlogged"),
            (jobs.topup_without_approval, "source_tid", "unapproved"),
            (jobs.approval_without_topup, "identificationnumber", "unpaid"),
            (jobs.charges_without_credit, "unique_identification_no", "charged")]:
        for row in job(spark, odd_dir).select(column).collect():
            want[row[0]].add(finding)
    got = jobs.exception_register(spark, odd_dir).collect()
    assert {r.log_id: r.findings for r in got} == {i: sorted(found) for i, found in want.items()}
    assert len(got) == len(want)
    con = oracle.duck(odd_dir)
    amounts = dict((i, (c, s, p)) for i, c, s, p in con.execute(f"""
        WITH r AS (SELECT log_id, min(client_id) c, max(amount) FILTER (WHERE processing_status = 'S') s
                   FROM deposit_requests GROUP BY 1),
        p AS (SELECT id, SUM(a) a FROM (
                SELECT unique_identification_no id, amount_transferred a FROM (SELECT DISTINCT * FROM wallet_ledger)
                WHERE comments IN ({", ".join(f"'{DEFAULT.credit_comment(p)}'" for p in DEFAULT.partners)})
                UNION ALL SELECT source_tid, amount FROM limit_topups) GROUP BY 1)
        SELECT coalesce(log_id, id), c, coalesce(s, 0), coalesce(a, 0) FROM r FULL JOIN p ON id = log_id""").fetchall())
    assert all((r.client_id, r.success_amount, r.credited_amount) == amounts.get(r.log_id, (None, 0, 0)) for r in got)


# ------------------------------------------------------------------ balances

def test_balances_run_on_over_days(spark):
    at = lambda **step: T0 + timedelta(**step)
    ledger = frame(spark, "wallet_ledger", [
        posting(5, "a", T0, "50"), posting(4, "b", T0, "80", "DR"),      # same time: posting 4 comes first
        posting(4, "b", T0, "80", "DR"),                                 # loaded twice
        posting(6, "c", at(minutes=3), "10", "XX"),                      # counts, changes nothing
        posting(7, "d", at(days=2), "30", "DR"), posting(8, "d", at(days=2, hours=1), "100"),
        posting(9, "e", T0, "5", wallet=None), posting(10, "f", at(days=1), "7", wallet="W2")])
    assert rows_of(balances.wallet_balance_history(ledger)) == [
        ("W1", date(2024, 1, 10), 3, money(-30), money(-30), money(-80)),
        ("W1", date(2024, 1, 12), 2, money(70), money(40), money(-60)),
        ("W2", date(2024, 1, 11), 1, money(7), money(7), money(7))]


# ------------------------------------------------------------------ causes

def test_each_credit_cause(spark):
    requests = frame(spark, "deposit_requests", [
        request("CDM1", T0), request("CDM2", T0), request("CDM3", T0, status="F"), request("CDM4", T0, partner="BANK_B"),
        request("CDM5", T0), request("CDM6", T0), request("CDM7", T0, amount=None), request("CDM1", T0 + DAY, status="P")])
    ledger = frame(spark, "wallet_ledger", [
        posting(1, "CDM2", T0 + DAY), posting(2, "CDM3", T0), posting(3, "CDM4", T0), posting(4, "CDM9", T0, "9"),
        posting(5, "CDM5", T0, "60"), posting(6, "CDM6", T0), posting(7, "CDM5", T0 + 5 * DAY)])
    none = frame(spark, "limit_approvals", []), frame(spark, "limit_topups", [])
    first, second = date(2024, 1, 10), date(2024, 1, 11)
    assert rows_of(causes.credit_variance_causes(requests, ledger, *none, DEFAULT)) == [
        (first, "amount", 1, money(40)), (first, "other_partner", 1, money(-100)), (first, "timing", 1, money(100)),
        (first, "uncredited", 1, money(100)), (first, "unlogged", 1, money(-9)), (first, "unsuccessful", 1, money(-100)),
        (second, "timing", 1, money(-100))]


@pytest.mark.parametrize("job,difference", [("credit_variance_causes", "diff_credited"), ("bank_variance_causes", "diff_bank")])
def test_causes_add_up_to_the_trackers_difference(spark, odd_dir, job, difference):
    explained = defaultdict(Decimal)
    for r in getattr(jobs, job)(spark, odd_dir).collect():
        explained[r.day] += r.amount
    tracker = {r.day: r[difference] for r in jobs.tracker_backfill(spark, odd_dir).collect()}
    assert {d: explained[d] for d in tracker} == tracker and set(explained) <= set(tracker)


# ------------------------------------------------------------------ settlements

def test_batches_against_what_they_pay_for(spark):
    line = lambda i, text, credit: (i, date(2024, 1, 11), T0, text, credit and money(credit), None)
    form = "CASH DEPOSIT SETTLEMENT 2024-01-10 BATCH "
    statement = frame(spark, "bank_statement_lines", [
        line(1, form + "1", "70"), line(2, form + "1", "30"), line(3, form + "2", "50"), line(4, form + "3 ", "999"),
        line(5, "cash deposit settlement 2024-01-10 BATCH 1", "999"), line(6, form + "4\n", "999")])
    item = lambda i, batch, row, amount, file="f": (i, date(2024, 1, 10), batch, file, row, money(amount))
    items = frame(spark, "bank_settlement_items", [
        item(1, 1, 2, "60"), item(2, 1, 3, "40"), item(3, 5, 4, "20"), item(4, 1, None, "5", None), item(5, 5, 2, "1", "other")])
    counted = spark.createDataFrame([("f", 2), ("f", 4)], "source_file string, sheet_row int")
    days = spark.createDataFrame([(date(2024, 1, 10), money(140)), (date(2024, 1, 9), money(1))], "day date, amount decimal(28,2)")
    d = date(2024, 1, 10)
    assert rows_of(settlements.settlement_batch_recon(statement, items, counted, days, DEFAULT)) == [
        (d, 1, *map(money, (100, 105, 60, -5, 40, 140, 10))), (d, 2, *map(money, (50, 0, 0, 50, 50, 140, 10))),
        (d, 5, *map(money, (0, 21, 20, -21, -20, 140, 10)))]


# ------------------------------------------------------------------ bank files

def cell(file, row, amount, delivery=1, when="2024-01-10 09:00:0"):
    return (file, delivery, row, f"R{row}", f"K{row}", f"T{row}", amount, f"{when}{row}", "", "")


def test_the_latest_delivery_of_a_file_wins_in_any_order(spark, out_dir):
    file = "mis/2024/01/11/CASH DEPOSIT MIS/DEPOSIT_MIS_20240110_1.xlsx"
    other = file.replace("_1.xlsx", "_2.xlsx")
    deliveries = [[cell(file, 2, "10"), cell(file, 3, "NA"), cell(file, 4, "30"), cell(other, 2, "7")],
                  [cell(file, 2, "11", 2), cell(file, 3, "20", 2), cell(file, 4, "bad", 2)], [cell(file, 2, "12", 3)]]
    results = []
    for number, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 2, 0, 2, 1)]):
        for i in order:
            store = bank_store.take_in(frame(spark, "bank_mis_resends", deliveries[i]), f"{out_dir}/files{number}")
            if (number, i) == (0, 1):
                assert bank_mis.quarantined(store).select("sheet_row").collect() == [(4,)]
        results.append(rows_of(bank_mis.staged(store).select("source_file", "sheet_row", "transaction_amount")))
    assert results == [[(file, 2, money(12)), (other, 2, money(7))]] * 3


def test_drop_report_names_days_without_files(spark, out_dir):
    rows = [cell("mis/2024/01/11/CASH DEPOSIT MIS/DEPOSIT_MIS_20240110_1.xlsx", 2, "10"),
            cell("mis/2024/01/11/CASH DEPOSIT MIS/DEPOSIT_MIS_20240110_1.xlsx", 3, ""),
            cell("mis/2024/01/11/late/DEPOSIT_MIS_20240112_1.xlsx", 2, "5"), cell("mis/other.xlsx", 2, "5")]
    store = bank_store.take_in(frame(spark, "bank_mis_resends", rows), f"{out_dir}/files")
    got = rows_of(bank_store.drop_report(store))
    assert [r[:1] + r[2:] for r in got] == [
        (date(2024, 1, 10), 1, 0, 1, 1, money(10)), (date(2024, 1, 11), 0, 0, 0, 0, money(0)), (date(2024, 1, 12), 1, 1, 1, 0, money(5))]
    assert got[1][1] == "mis/2024/01/12/CASH DEPOSIT MIS/DEPOSIT_MIS_20240111*.xlsx"
    assert bank_store.drop_report(store.where("false")).count() == 0


def test_restated_days_equal_a_fresh_load(spark, out_dir, odd_dir):
    got = {r.day: r for r in jobs.bank_resend_restatement(spark, odd_dir).collect()}
    assert rows_of(jobs.bank_resend_restatement(spark, odd_dir)) == rows_of(spark.createDataFrame(got.values()))
    con = oracle.duck(odd_dir)
    tracker = lambda: {r[0]: r for r in con.execute(f"SELECT day, net_request_amount, bank_amount, diff_bank FROM ({reference_sql('tracker_backfill')})").fetchall()}
    old = tracker()
    con.execute("CREATE TABLE fresh AS SELECT * FROM bank_mis_rows WHERE source_file NOT IN (SELECT source_file FROM bank_mis_resends)")
    con.execute("""INSERT INTO fresh SELECT * EXCLUDE (delivery_no) FROM bank_mis_resends r WHERE delivery_no =
                   (SELECT max(delivery_no) FROM bank_mis_resends m WHERE m.source_file = r.source_file)""")
    con.execute("CREATE OR REPLACE VIEW bank_mis_rows AS SELECT * FROM fresh")
    new = tracker()
    assert len(got) > 3
    for day, r in got.items():
        assert (r.net_request_amount, r.old_bank_amount, r.old_diff_bank) == old[day][1:]
        assert (r.new_bank_amount, r.new_diff_bank) == new[day][2:]


def test_month_close_makes_shared_steps_once(spark, out_dir, sf001, monkeypatch):
    stored, publish = {}, month_close.publish_month

    def look(built, out):
        for name, df in built.items():
            leaves = df.select("*")._jdf.queryExecution().withCachedData().collectLeaves()
            stored[name] = [leaves.apply(i).nodeName() for i in range(leaves.size())].count("InMemoryRelation")
        return publish(built, out)

    monkeypatch.setattr(month_close, "publish_month", look)
    jobs.month_close_run(spark, sf001)
    # bank rows and paired top-ups; the register needs the bank rows of all files, the rollup only top-ups
    assert stored == {"detail": 2, "tracker": 2, "partners": 1, "exceptions": 1, "agents": 0, "statement": 0}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
