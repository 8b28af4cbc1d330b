"""Credit terms: who exceeded their limit, and which salesperson is responsible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, check_date
from ledgerage.functions.money import MONEY, sum_money
from ledgerage.operators.history import posted_lines
from ledgerage.plans.reports import ReportParams, totals_per_partner
from ledgerage.sources.ledger import Ledger

CUSTOMER = ("company_id", "partner_id")


def credit_limit_breaches(ledger: Ledger, as_of: dt.date | str) -> DataFrame:
    """Unbroken periods in which a customer owed a company more than its limit.

    ``company_id, partner_id, first_day, last_day, peak_excess, user_id``.
    ``last_day`` is NULL if the breach lasts at ``as_of``; ``user_id`` is the
    salesperson of the terms that held on the first day.  Balances and terms
    are first reduced to one row per customer and day, so even the largest
    customer has no more rows than there are days.
    """
    ledger.require("credit_terms")
    as_of = F.lit(check_date(as_of))
    owed = posted_lines(ledger).where(F.col("partner_id").isNotNull() & (F.col("date") <= as_of)) \
        .groupBy(*CUSTOMER, F.col("date").alias("day")).agg(F.sum("amount").alias("change"))
    terms = ledger.credit_terms.where(F.col("valid_from") <= as_of).groupBy(*CUSTOMER, F.col("valid_from").alias("day")) \
        .agg(F.max(F.struct("id", "credit_limit", "user_id")).alias("terms"))
    days = owed.unionByName(terms, allowMissingColumns=True).groupBy(*CUSTOMER, "day").agg(
        F.sum("change").alias("change"), F.first("terms", ignorenulls=True).alias("terms"))

    by_day = Window.partitionBy(*CUSTOMER).orderBy("day")
    states = days.select(
        *CUSTOMER, "day", F.coalesce(F.sum("change").over(by_day), F.lit(0)).alias("balance"),
        F.last("terms", ignorenulls=True).over(by_day).alias("terms"))
    excess = F.col("balance") - F.col("terms.credit_limit")
    # A new period starts wherever the state changes between breach and none.
    breach = F.coalesce(excess > 0, F.lit(False))
    marked = states.select(*CUSTOMER, "day", excess.cast(MONEY).alias("excess"), "terms.user_id", breach.alias("breach")) \
        .withColumn("turns", F.col("breach") != F.lag("breach", 1, False).over(by_day)) \
        .withColumn("period", F.count_if("turns").over(by_day))
    periods = marked.groupBy(*CUSTOMER, "period").agg(
        F.min("day").alias("first_day"), F.max("excess").alias("peak_excess"), F.first("breach").alias("breach"),
        F.min(F.struct("day", "user_id"))["user_id"].alias("user_id"))
    following = F.lead("first_day").over(Window.partitionBy(*CUSTOMER).orderBy("period"))
    return periods.withColumn("last_day", F.date_sub(following, 1)).where("breach").select(
        *CUSTOMER, "first_day", "last_day", "peak_excess", "user_id")


def aging_by_salesperson(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Customer aging per salesperson responsible for the customer at ``as_of``.

    ``user_id, salesperson, items, partners, intv0 .. intv5, balance``.  Items
    of customers without terms or salesperson share the row without
    ``user_id``.
    """
    ledger.require("credit_terms", "users")
    p = ReportParams("RB", as_of, width)
    items = totals_per_partner(
        ledger, p, ["company_id"], [F.count(F.lit(1)).alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]])
    responsible = ledger.credit_terms.where(F.col("valid_from") <= F.lit(p.as_of)).groupBy(*CUSTOMER) \
        .agg(F.max(F.struct("valid_from", "id", "user_id"))["user_id"].alias("user_id"))
    sums = [F.sum("items").alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]]
    per_user = items.join(responsible, list(CUSTOMER), "left").groupBy("user_id", "partner_id").agg(*sums) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("partners"), *sums)
    names = ledger.users.select(F.col("id").alias("user_id"), F.col("name").alias("salesperson"))
    return per_user.join(names, "user_id", "left").select("user_id", "salesperson", "items", "partners", *AMOUNT_COLUMNS)
