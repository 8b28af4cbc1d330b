"""Applying payments, credit terms, past balances and intake, worked out by hand on the hand-built ledger."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS
from ledgerage.operators.quality import clean_move_lines
from ledgerage.operators.running import running_sums
from ledgerage.plans import closings, credit, intake, matching
from ledgerage.sources.schemas import TABLE_SCHEMAS
from tests.golden import AS_OF, D, money
from tests.test_worked_cases import amounts, rows

MARCH, FEBRUARY, JANUARY = AS_OF, D("2024-02-29"), D("2024-01-31")


@pytest.fixture(scope="module")
def terms(spark, golden):
    """Credit terms of three partners; two of partner 1 start on the same day."""
    values = [
        (1, 1, 1, D("2024-01-01"), money(400), 7), (2, 1, 1, D("2024-02-10"), money(550), 8),
        (3, 1, 1, D("2024-02-10"), money(700), 9), (4, 1, 1, D("2024-03-10"), money(550), 8),
        (5, 2, 1, D("2024-01-01"), money(100), None), (6, 3, 1, D("2024-01-01"), None, 7), (7, 1, 1, D("2024-04-02"), money(0), 9)]
    users = [(8, "Sam", True), (9, "Kim", False)]
    return golden.replace(
        credit_terms=spark.createDataFrame(values, TABLE_SCHEMAS["res_partner_credit"]),
        users=spark.createDataFrame(users, TABLE_SCHEMAS["res_users"]))


def test_payments_go_to_the_oldest_documents(golden):
    got = rows(matching.payment_application_proposal(golden), "variant", "payment_line_id", "document_line_id", "amount")
    assert got == {("RF", 3, 4, money(30)), ("RF", 13, 4, money(10)), ("RF", 9, 7, money(0.01)), ("RF", 9, 6, money(24.99)),
                   ("PF", 22, 21, money(50)), ("PF", 25, 27, money(35))}


def test_running_sums_of_a_group_larger_than_a_task(spark):
    many = spark.range(5000).selectExpr("IF(id < 4500, 1, id) AS k", "id", "CAST(id % 7 AS DECIMAL(18,2)) AS v", "1 AS one")
    summed = running_sums(many, ["k"], ["id"], {"total": "v", "n": "one"})
    total = 0
    for r in summed.where("k = 1").orderBy("id").collect():
        total += r.v
        assert (r.total, r.n) == (total, r.id + 1)
    assert summed.where("k > 1 AND (total <> v OR n <> 1)").count() == 0
    assert summed.count() == 5000


def test_balances_lie_on_the_last_instalments(spark, golden):
    due = [(1, 2, "2024-03-01", 100), (2, 2, "2024-04-15", 60), (3, 2, "2024-05-15", 50), (4, 21, "2024-03-01", 100), (5, 21, "2024-03-01", -5)]
    plans = spark.createDataFrame([(i, m, D(d), money(a)) for i, m, d, a in due], TABLE_SCHEMAS["account_move_instalment"])
    got = rows(matching.instalment_aging(golden.replace(instalments=plans), AS_OF), "variant", "partner_id", *AMOUNT_COLUMNS)
    assert {("RB", 1, *amounts(200, 10, 280, 0, 0, 0, 490)), ("PB", 1, *amounts(0, 100, 0, 150, -50, 0, 200))} < got
    plain = matching.instalment_aging(golden.replace(instalments=plans.limit(0)), AS_OF)
    assert ("RB", 1, *amounts(90, 120, 280, 0, 0, 0, 490)) in rows(plain, "variant", "partner_id", *AMOUNT_COLUMNS)


def test_aging_at_an_earlier_closing(golden):
    got = rows(closings.closing_date_aging(golden, [AS_OF, "2024-02-29"]).where(F.col("closing_date") == FEBRUARY),
               "side", "partner_id", "items", *AMOUNT_COLUMNS)
    assert got == {
        ("receivable", 1, 2, *amounts(200, 300, 0, 0, 0, 0, 500)), ("receivable", 2, 4, *amounts(0, 60, 0, -24.99, 0, 0, 105.01)),
        ("payable", 1, 2, *amounts(0, 0, 200, 0, 0, 0, 200)), ("payable", 2, 1, *amounts(0, 0, 0, 120, 0, 0, 120))}


def test_money_rolls_from_bucket_to_bucket(golden):
    got = closings.bucket_roll_rates(golden, JANUARY, MARCH)
    assert rows(got, "month_end", "from_bucket", "to_bucket", "amount") == {
        (JANUARY, "intv0", "intv1", money(300)), (JANUARY, "intv1", "intv1", money(60)), (JANUARY, "intv2", "intv3", money(0.01)),
        (FEBRUARY, "intv0", "intv1", money(1250)), (FEBRUARY, "intv0", "paid", money(50)), (FEBRUARY, "intv1", "intv2", money(280)),
        (FEBRUARY, "intv1", "intv3", money(60)), (FEBRUARY, "intv1", "paid", money(20)), (FEBRUARY, "intv3", "intv4", money(0.01))}
    shares = got.groupBy("company_id", "month_end", "from_bucket").agg(F.sum("share").alias("whole")).collect()
    assert all(r.whole == pytest.approx(1) for r in shares)


def test_allowance_follows_past_losses(golden):
    got = {r.bucket: r for r in closings.bad_debt_allowance(golden, JANUARY, MARCH, after=1).collect()}
    want = {"intv0": (100, 1550 / 1600), "intv1": (1250, 400 / 420), "intv2": (280, 1), "intv3": (60, 1), "intv4": (0.01, None)}
    assert set(got) == set(want)
    for bucket, (amount, rate) in want.items():
        assert got[bucket].open_amount == money(amount)
        assert got[bucket].loss_rate == (rate if rate is None else pytest.approx(rate))
        assert got[bucket].allowance == (rate if rate is None else pytest.approx(amount * rate))
    with pytest.raises(ValueError):
        closings.bad_debt_allowance(golden, JANUARY, "2024-03-30")


def test_forecast_follows_past_payments(spark, golden):
    """Two more payments after the end of January: 20 in the first week, 100 in the second."""
    more = [(6, 999, D("2024-02-05"), money(20)), (4, 999, D("2024-02-10"), money(100)), (10, 999, D("2024-04-01"), money(500))]
    paid = spark.createDataFrame(more, "debit_move_id bigint, credit_move_id bigint, max_date date, amount decimal(18,2)")
    ledger = golden.replace(allocations=golden.allocations.unionByName(paid, allowMissingColumns=True))
    got = {(r.side, r.week): r for r in closings.cash_forecast(ledger, JANUARY, MARCH, weeks=4).collect()}
    assert len(got) == 8 and got["payable", 4].week_end == D("2024-04-28")
    want = {("receivable", 1): 1250 * 20 / 300, ("receivable", 2): 100 * 100 / 1600}
    assert {k: r.expected for k, r in got.items()} == {k: pytest.approx(want.get(k, 0)) for k in got}


def test_interest_counts_overdue_days(golden):
    got = {r.line_id: r for r in closings.late_payment_interest(golden, AS_OF, rate=0.1).collect()}
    want = {2: (150, 6000), 4: (280, 9300), 7: (0.01, 1.2), 10: (500, 15000), 11: (600, 18000)}
    assert {i: (r.open_amount, r.money_days) for i, r in got.items()} == {i: amounts(*w) for i, w in want.items()}
    assert got[2].interest == pytest.approx(6000 * 0.1 / 365) and got[2].ref == "M2"


def test_days_sales_outstanding(golden):
    got = {r.month: r for r in closings.days_sales_outstanding(golden, FEBRUARY, D("2024-08-31")).collect()}
    assert len(got) == 7
    february = got[D("2024-02-01")]
    assert (february.balance, february.revenue) == amounts(1705.01, 1645)
    assert february.dso_days == pytest.approx(1705.01 / 1645 * 91)
    assert got[D("2024-08-01")].revenue == 0 and got[D("2024-08-01")].dso_days is None


def test_limits_are_breached_in_unbroken_periods(terms):
    got = rows(credit.credit_limit_breaches(terms, AS_OF), "partner_id", "first_day", "last_day", "peak_excess", "user_id")
    assert got == {(1, D("2024-02-01"), D("2024-02-09"), money(100), 7), (1, D("2024-03-10"), D("2024-03-30"), money(50), 8),
                   (2, D("2024-01-30"), None, money(5.01), None)}


def test_aging_per_salesperson(terms):
    got = rows(credit.aging_by_salesperson(terms, AS_OF), "user_id", "salesperson", "items", "partners", "balance")
    assert got == {(8, "Sam", 5, 1, money(490)), (None, None, 5, 1, money(-19.99))}


def test_intake_quarantines_whole_entries(spark, golden, scratch):
    """Every entry but the first has one made-up fault."""
    now = dt.datetime(2024, 4, 1)
    # line, entry, company, account, debit, credit
    lines = [(1, 1, 1, 10, 5, 0), (2, 1, 1, 30, 0, 5), (2, 1, 1, 30, 0, 5), (3, 99, 1, 10, 1, 0), (4, 3, 1, 77, 2, 0), (5, 3, 1, 10, 0, 2),
             (6, 4, 2, 10, 2, 0), (7, 4, 1, 10, 0, 2), (8, 5, 1, 10, 2, 0), (9, 5, 1, 10, 0, 1)]
    columns = "id bigint, move_id bigint, company_id bigint, account_id bigint, debit int, credit int"
    made_up = spark.createDataFrame(lines, columns)
    template = golden.lines.limit(1).drop("id", "move_id", "company_id", "account_id", "debit", "credit")
    line_table = made_up.crossJoin(template).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["account_move_line"].fields])
    links = [(1, 1, 2), (2, 1, 3), (3, 1, 500), (4, 8, 9)]
    allocations = spark.createDataFrame(
        [(i, d, c, money(1), None, None, 1, AS_OF, now) for i, d, c in links], TABLE_SCHEMAS["account_partial_reconcile"])
    ledger = golden.replace(lines=line_table, allocations=allocations, moves=golden.moves.where("id <= 5"))
    want = {
        ("account_move", "accepted", 1), ("account_move", "no_lines", 1), ("account_move", "unknown_account", 1),
        ("account_move", "other_company", 1), ("account_move", "unbalanced", 1), ("account_move_line", "accepted", 2),
        ("account_move_line", "no_entry", 1), ("account_move_line", "unknown_account", 2), ("account_move_line", "other_company", 2),
        ("account_move_line", "unbalanced", 2), ("account_partial_reconcile", "accepted", 1),
        ("account_partial_reconcile", "quarantined_line", 2), ("account_partial_reconcile", "missing_line", 1)}
    for _ in range(2):
        assert rows(intake.take_in(ledger, scratch), "table_name", "reason", "rows") == want
    accepted = intake.accepted_ledger(ledger, scratch)
    assert rows(accepted.lines, "id", "debit") == {(1, money(5)), (2, money(0))} and accepted.lines.count() == 2
    assert {r.reason for r in intake.take_in(accepted, f"{scratch}/again").collect()} == {"accepted"}
    held = spark.read.parquet(f"{scratch}/quarantine/account_move_line.parquet")
    assert held.columns == [*ledger.lines.columns, "reason"]


def test_late_recorded_lines_restate_closings(golden):
    """All lines of the hand-built ledger were recorded on 1 April."""
    got = {(r.side, r.month_end, r.known_on): (r.balance, r.change)
           for r in closings.closing_balance_restatements(golden, FEBRUARY, D("2024-05-31"), later=2).collect()}
    assert len(got) == 2 * (3 + 3 + 2 + 1)
    april = D("2024-04-30")
    assert got["receivable", FEBRUARY, MARCH] == amounts(0, 0)
    assert got["receivable", FEBRUARY, april] == amounts(1705.01, 1705.01)
    assert got["receivable", MARCH, april] == amounts(1705, 1705)
    assert got["receivable", april, april] == amounts(1695, 0)
