"""Analyses of what was open at past closing dates, and what became of it."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, bucket_columns, bucket_name, check_date, check_width
from ledgerage.functions.money import MONEY, cent, money, sum_money, zero_money
from ledgerage.operators.history import daily_changes, open_after, posted_lines, with_history
from ledgerage.operators.partners import company_partner_labels
from ledgerage.sources.ledger import Ledger


def month_ends_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in months]


def _day(dates: Sequence[dt.date], period: Column) -> Column:
    return F.get(F.array(*[F.lit(d) for d in dates]), period)


def closing_date_aging(ledger: Ledger, closings: Sequence[dt.date | str], width: int = 30) -> DataFrame:
    """Customer and vendor aging as it stood at each closing date.

    ``closing_date, side, company_id, partner_id, partner_name, items, intv0 ..
    intv5, balance``.  Lines and allocations dated after a closing date do not
    count for it.  Invoices and bills age from their due date, other lines
    from their posting date.  Items up to one cent are left out, except
    customer documents.
    """
    width, dates = check_width(width), sorted(map(check_date, closings))
    receivable, document = F.col("side") == "receivable", F.col("open_amount") > 0
    lines = posted_lines(ledger, ("receivable", "payable"))
    rows = with_history(lines, ledger, dates).select(
        _day(dates, F.col("period")).alias("closing_date"), "side", "company_id", "partner_id",
        money(F.when(receivable, F.col("amount")).otherwise(-F.col("amount"))).alias("open_amount"),
        money(F.when(receivable, open_after(F.col("period"))).otherwise(-open_after(F.col("period")))).alias("open"),
        "date", "date_maturity")
    items = rows.where((F.abs("open") > cent()) | (receivable & document & (F.col("open") != 0)))
    days = F.datediff("closing_date", F.when(document, F.col("date_maturity")).otherwise(F.col("date")))
    keys = ["closing_date", "side", "company_id", "partner_id"]
    totals = items.select(*keys, *bucket_columns(days, F.col("open"), width)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS])
    return totals.join(company_partner_labels(ledger), "partner_id").select(*keys, "partner_name", "items", *AMOUNT_COLUMNS)


def customer_documents(ledger: Ledger) -> DataFrame:
    """Posted customer lines that are owed and have a due date."""
    return posted_lines(ledger).where("amount > 0 AND date_maturity IS NOT NULL")


def _months_open(ledger: Ledger, months: Sequence[dt.date], later: int, width: int) -> DataFrame:
    """Documents at each month end with what is open then and ``later`` months on, and both buckets."""
    period = F.col("period")
    at = lambda p: F.greatest(open_after(p), zero_money())
    bucket = lambda p: bucket_name(F.datediff(_day(months, p), F.col("date_maturity")), width)
    return with_history(customer_documents(ledger), ledger, months).select(
        "company_id", "period", _day(months, period).alias("month_end"),
        at(period).alias("open"), bucket(period).alias("bucket"),
        F.least(at(period), at(period + later)).alias("still_open"), bucket(period + later).alias("later_bucket"),
    ).where("open > 0")


def bucket_roll_rates(ledger: Ledger, first: dt.date | str, last: dt.date | str, width: int = 30) -> DataFrame:
    """Where the open customer money of each month end stood one month later.

    ``company_id, month_end, from_bucket, to_bucket, amount, share`` for every
    month from ``first`` up to the one before ``last``; ``to_bucket`` is
    ``paid`` or a bucket, ``share`` the part of the money in ``from_bucket``.
    """
    width, months = check_width(width), month_ends_between(check_date(first), check_date(last))
    rows = _months_open(ledger, months, 1, width).where(F.col("period") < len(months) - 1)
    moves = F.array(
        F.struct(F.col("later_bucket").alias("to_bucket"), F.col("still_open").alias("moved")),
        F.struct(F.lit("paid").alias("to_bucket"), money(F.col("open") - F.col("still_open")).alias("moved")))
    keys = ["company_id", "month_end", F.col("bucket").alias("from_bucket")]
    moved = rows.select(*keys, F.inline(moves)).where("moved > 0").groupBy("company_id", "month_end", "from_bucket", "to_bucket") \
        .agg(sum_money("moved").alias("amount"))
    # At most seven rows make up a bucket of one company and month.
    whole = F.sum("amount").over(Window.partitionBy("company_id", "month_end", "from_bucket"))
    return moved.withColumn("share", F.col("amount").cast("double") / whole.cast("double"))


def bad_debt_allowance(ledger: Ledger, first: dt.date | str, as_of: dt.date | str, width: int = 30, after: int = 12) -> DataFrame:
    """What will probably not be collected of the customer money open at ``as_of``, a month end.

    ``company_id, bucket, open_amount, loss_rate, allowance``.  Money still
    open ``after`` months later counts as lost; the loss rate is the lost part
    of all money seen in the company's bucket at month ends since ``first``.
    """
    width, months = check_width(width), month_ends_between(check_date(first), check_date(as_of))
    if months[-1] != check_date(as_of):
        raise ValueError("as_of must be the last day of a month")
    rows = _months_open(ledger, months, after, width)
    now, past = F.col("period") == len(months) - 1, F.col("period") < len(months) - after
    totals = rows.groupBy("company_id", "bucket").agg(
        F.count_if(now).alias("items"), sum_money(F.when(now, F.col("open"))).alias("open_amount"),
        F.sum(F.when(past, F.col("open"))).cast("double").alias("seen"),
        F.sum(F.when(past, F.col("still_open"))).cast("double").alias("lost"))
    rate = F.col("lost") / F.col("seen")
    return totals.where("items > 0").select(
        "company_id", "bucket", "open_amount", rate.alias("loss_rate"), (F.col("open_amount").cast("double") * rate).alias("allowance"))


def cash_forecast(ledger: Ledger, first: dt.date | str, as_of: dt.date | str, width: int = 30, weeks: int = 13) -> DataFrame:
    """Money expected from customers and by vendors in each of the next ``weeks``.

    ``company_id, side, week, week_end, expected``.  What is open at ``as_of``
    is paid as documents equally overdue were: the share of a week is the part
    of the money open at past month ends since ``first`` that was paid in that
    week after them.  Only month ends whose weeks are all over count.
    Documents not yet issued are not forecast, and a bucket that was never
    open before adds nothing.
    """
    width, as_of = check_width(width), check_date(as_of)
    past = [m for m in month_ends_between(check_date(first), as_of) if m + dt.timedelta(weeks=weeks) <= as_of]
    sign = F.when(F.col("side") == "receivable", 1).otherwise(-1)
    documents = posted_lines(ledger, ("receivable", "payable")).where(
        (F.col("amount") * sign > 0) & F.col("date_maturity").isNotNull() & (F.col("date") <= F.lit(as_of)))

    def open_on(day: Column) -> Column:
        done = F.filter("changes", lambda c: c["settled_on"] <= day)
        left = F.aggregate(done, F.col("amount"), lambda sum_, c: (sum_ + c["change"]).cast(MONEY))
        return F.greatest(money(left * sign), zero_money())

    # A document settled for good needs no rows for the month ends after that.
    settled = F.when(open_on(F.lit(as_of)) == 0, F.array_max("changes")["settled_on"]).otherwise(F.lit(as_of))
    days = F.array(*[F.struct(F.lit(m).alias("day"), F.lit(False).alias("now")) for m in past],
                   F.struct(F.lit(as_of).alias("day"), F.lit(True).alias("now")))
    seen = (
        documents.join(daily_changes(ledger, as_of), "line_id", "left")
        .withColumn("changes", F.coalesce("changes", F.array().cast("array<struct<settled_on:date,change:decimal(38,2)>>")))
        .withColumn("until", settled)
        .select("*", F.inline(F.filter(days, lambda d: (d["day"] >= F.col("date")) & (d["day"] <= F.col("until")))))
        .select("company_id", "side", "now", bucket_name(F.datediff("day", F.col("date_maturity")), width).alias("bucket"),
                *[open_on(F.date_add("day", 7 * k)).alias(f"open{k}") for k in range(weeks + 1)])
        .where("open0 > 0")
    )
    # From here on a company has no more rows than there are sides and buckets.
    sums = seen.groupBy("company_id", "side", "bucket").agg(
        F.sum(F.when(F.col("now"), F.col("open0"))).cast("double").alias("due"),
        *[F.sum(F.when(~F.col("now"), F.col(f"open{k}"))).alias(f"open{k}") for k in range(weeks + 1)])
    paid = [F.struct(
        F.lit(k).alias("week"), F.date_add(F.lit(as_of), 7 * k).alias("week_end"),
        ((F.col(f"open{k - 1}") - F.col(f"open{k}")).cast("double") / F.col("open0").cast("double")).alias("share"),
    ) for k in range(1, weeks + 1)]
    return sums.where("due > 0").select("company_id", "side", "due", F.inline(F.array(*paid))) \
        .groupBy("company_id", "side", "week", "week_end") \
        .agg(F.coalesce(F.sum(F.col("due") * F.col("share")), F.lit(0.0)).alias("expected"))


def late_payment_interest(ledger: Ledger, as_of: dt.date | str, rate: float = 0.08) -> DataFrame:
    """Simple interest on customer invoices for every day on which money was overdue.

    ``line_id, company_id, partner_id, ref, open_amount, money_days, interest``.
    ``money_days`` adds up the amount open on each day from the due date to the
    day before ``as_of``; ``rate`` is that of a year of 365 days.
    """
    as_of = check_date(as_of)
    invoices = customer_documents(ledger).where((F.col("move_type") == "out_invoice") & (F.col("date") <= F.lit(as_of)))
    end = F.struct(F.lit(as_of).alias("settled_on"), F.lit(0).cast(MONEY).alias("change"))
    steps = F.concat(F.coalesce("changes", F.array().cast("array<struct<settled_on:date,change:decimal(38,2)>>")), F.array(end))
    start = F.struct(
        F.greatest("date", "date_maturity").alias("day"), F.col("amount").alias("open"), F.lit(0).cast(MONEY).alias("money_days"))

    def until(state: Column, step: Column) -> Column:
        """Count the days up to a change at the amount open before it."""
        days = F.greatest(F.datediff(step["settled_on"], state["day"]), F.lit(0))
        return F.struct(
            F.greatest(state["day"], step["settled_on"]).alias("day"), money(state["open"] + step["change"]).alias("open"),
            money(state["money_days"] + F.greatest(state["open"], zero_money()).cast("decimal(28,2)") * days).alias("money_days"))

    counted = invoices.join(daily_changes(ledger, as_of), "line_id", "left").withColumn("state", F.aggregate(steps, start, until))
    return counted.select(
        "line_id", "company_id", "partner_id", "ref", F.greatest("state.open", zero_money()).alias("open_amount"),
        F.col("state.money_days").alias("money_days"), (F.col("state.money_days").cast("double") * rate / 365).alias("interest"),
    ).where("money_days > 0")


def closing_balance_restatements(ledger: Ledger, first: dt.date | str, last: dt.date | str, later: int = 12) -> DataFrame:
    """How month-end balances changed after closing because lines were recorded late.

    ``company_id, side, month_end, known_on, balance, change``: the balance at
    every month end as known then and at each of the ``later`` month ends
    after it, up to ``last``; ``change`` is the difference to what was known
    at first.  Entries count by their state of today.
    """
    ledger.require("companies")
    months = month_ends_between(check_date(first), check_date(last))
    start, n = months[0].year * 12 + months[0].month - 1, len(months)
    number = lambda day: F.greatest(F.year(day) * 12 + F.month(day) - 1 - start, F.lit(0))
    recorded = ledger.lines.select(F.col("id").alias("line_id"), "move_id", F.to_date("create_date").alias("recorded")) \
        .dropDuplicates(["move_id", "line_id"])
    lines = posted_lines(ledger, ("receivable", "payable")).join(recorded, ["move_id", "line_id"])
    signed = F.when(F.col("side") == "receivable", F.col("amount")).otherwise(-F.col("amount"))
    keys = ["company_id", "side"]
    posted = lines.groupBy(*keys, number("date").alias("month"), number("recorded").alias("known")).agg(F.sum(signed).alias("sum"))
    # From here on a company has no more rows than there are pairs of months.
    pairs = F.expr(f"sequence(0, {n - 1})")
    grid = ledger.companies.select(F.col("id").alias("company_id"), F.explode(F.array(F.lit("receivable"), F.lit("payable"))).alias("side")) \
        .withColumn("month", F.explode(pairs)).withColumn("known", F.explode(pairs)).withColumn("sum", F.lit(0).cast(MONEY))
    cells = posted.join(F.broadcast(ledger.companies.select(F.col("id").alias("company_id"))), "company_id", "left_semi") \
        .where(f"month < {n} AND known < {n}").unionByName(grid).groupBy(*keys, "month", "known").agg(F.sum("sum").alias("sum"))
    until_known = F.sum("sum").over(Window.partitionBy(*keys, "month").orderBy("known"))
    until_month = F.sum("sum").over(Window.partitionBy(*keys, "known").orderBy("month"))
    balances = cells.withColumn("sum", until_known).withColumn("balance", until_month.cast(MONEY)) \
        .where(F.col("known").between(F.col("month"), F.col("month") + later))
    then = F.first("balance").over(Window.partitionBy(*keys, "month").orderBy("known"))
    return balances.select(
        *keys, _day(months, F.col("month")).alias("month_end"), _day(months, F.col("known")).alias("known_on"),
        "balance", money(F.col("balance") - then).alias("change"))


def days_sales_outstanding(ledger: Ledger, first: dt.date | str, last: dt.date | str, trailing: int = 3) -> DataFrame:
    """How many days of revenue each company's customers owe, for every month.

    ``company_id, month, balance, revenue, dso_days``: the balance at the
    month's end, the revenue of the ``trailing`` months that end with it, and
    their ratio in days; NULL without revenue.
    """
    ledger.require("companies")
    months = month_ends_between(check_date(first), check_date(last))
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    sale = F.col("move_type").isin("out_invoice", "out_refund")
    posted = posted_lines(ledger).where(F.col("date") <= F.lit(months[-1])).groupBy("company_id", number("date").alias("number")).agg(
        F.sum("amount").alias("change"), F.sum(F.when(sale, F.col("amount"))).alias("sold"))
    # Every company gets every month, whether anything was posted or not.
    grid = ledger.companies.select(F.col("id").alias("company_id"), F.explode(F.array(*[F.lit(m) for m in months])).alias("month_end")) \
        .withColumn("number", number("month_end"))
    rows = posted.unionByName(grid, allowMissingColumns=True).groupBy("company_id", "number").agg(
        F.max("month_end").alias("month_end"), F.sum("change").alias("change"), F.sum("sold").alias("sold"))
    in_order = Window.partitionBy("company_id").orderBy("number")
    month = F.trunc("month_end", "month")
    days = F.datediff("month_end", F.add_months(month, 1 - trailing)) + 1
    summed = rows.select(
        "company_id", "month_end",
        F.coalesce(F.sum("change").over(in_order), F.lit(0)).cast(MONEY).alias("balance"),
        F.coalesce(F.sum("sold").over(in_order.rangeBetween(1 - trailing, 0)), F.lit(0)).cast(MONEY).alias("revenue"))
    ratio = F.col("balance").cast("double") / F.col("revenue").cast("double") * days
    return summed.where("month_end IS NOT NULL").select(
        "company_id", month.alias("month"), "balance", "revenue", F.when(F.col("revenue") > 0, ratio).alias("dso_days"))
