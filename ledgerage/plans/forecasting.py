"""Learning from settled customer invoices.

A customer invoice line is a posted ``out_invoice`` debit on a receivable
account.  It is *settled* once its stored residual is 0; its settlement
date is the latest ``max_date`` of the allocations against it, and its
delay is the settlement date minus the due date.

* :func:`late_payment_risk` -- logistic regression (Spark ML) giving each
  open invoice the probability it is settled more than 30 days late.
* :func:`settlement_date_forecast` -- due date plus the median delay of the
  same partner and company, falling back to the company, then to all.
* :func:`settlement_delay_profile` -- exact lateness figures per company and
  due month, the history both models learn from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.functions.buckets import check_date
from ledgerage.operators.open_items import on_side_lines, posted_moves
from ledgerage.sources.ledger import Ledger

LATE_AFTER_DAYS = 30


def customer_invoices(ledger: Ledger) -> DataFrame:
    """Distinct customer invoice lines with their settlement date (NULL when open)."""
    moves = posted_moves(ledger, ("out_invoice",)).select(F.col("id").alias("move_id"))
    lines = (on_side_lines(ledger, "receivable").where(F.col("debit") > 0)
             .join(moves, "move_id", "left_semi")
             .select(F.col("id").alias("line_id"), "move_id", "partner_id", "company_id", "date",
                     "date_maturity", "debit", "amount_residual")
             .dropDuplicates(["move_id", "line_id"]))
    settled_on = ledger.allocations.groupBy(F.col("debit_move_id").alias("line_id")).agg(
        F.max("max_date").alias("settled_on"))
    inv = lines.join(settled_on, "line_id", "left")
    due = F.coalesce(F.col("date_maturity"), F.col("date"))
    return inv.select(
        "line_id", "partner_id", "company_id", "date", due.alias("due"), "debit", "amount_residual",
        F.when(F.col("amount_residual") == 0, F.col("settled_on")).alias("settled_on"),
    )


def _features(inv: DataFrame, history: DataFrame, leave_one_out: bool = False) -> DataFrame:
    """Invoice features plus the partner's settlement history.

    For training rows (``leave_one_out``) the row's own outcome is taken out
    of its partner's history, so the label never leaks into a feature.
    """
    stats = history.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("p_n"), F.sum("late").alias("p_late"), F.sum("delay").alias("p_delay"))
    out = inv.join(stats, "partner_id", "left")
    n, late, delay = F.coalesce("p_n", F.lit(0)), F.coalesce("p_late", F.lit(0.0)), F.coalesce("p_delay", F.lit(0))
    if leave_one_out:
        # Rows without a partner match no history, so there is nothing to take out.
        matched = F.col("p_n").isNotNull()
        n = F.when(matched, n - 1).otherwise(n)
        late = F.when(matched, late - F.col("late")).otherwise(late)
        delay = F.when(matched, delay - F.col("delay")).otherwise(delay)
    return out.select(
        "*",
        F.log1p(F.col("debit").cast("double")).alias("f_amount"),
        F.datediff("due", "date").cast("double").alias("f_terms"),
        F.log1p(n.cast("double")).alias("f_history"),
        F.when(n > 0, late / n).otherwise(F.lit(0.5)).cast("double").alias("f_late_rate"),
        F.when(n > 0, delay / n).otherwise(F.lit(0.0)).cast("double").alias("f_avg_delay"),
        F.col("company_id").cast("string").alias("f_company"),
    )


def settled_history(ledger: Ledger) -> DataFrame:
    inv = customer_invoices(ledger).where(F.col("settled_on").isNotNull())
    delay = F.datediff("settled_on", "due")
    return inv.select("*", delay.alias("delay"), (delay > LATE_AFTER_DAYS).cast("double").alias("late"))


def fit_late_payment_model(train: DataFrame, history: DataFrame):
    """Fit the pipeline on settled invoices (``late`` label) with partner history.

    ``train`` must be part of ``history``: its rows' own outcomes are left
    out of their partner features.
    """
    feats = _features(train, history, leave_one_out=True)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="f_company", outputCol="f_company_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_company_ix"], outputCols=["f_company_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["f_amount", "f_terms", "f_history", "f_late_rate", "f_avg_delay",
                                   "f_company_vec"], outputCol="features"),
        LogisticRegression(labelCol="late", featuresCol="features", maxIter=50, regParam=0.01),
    ])
    return pipe.fit(feats)


def score(model, invoices: DataFrame, history: DataFrame) -> DataFrame:
    scored = model.transform(_features(invoices, history))
    return scored.withColumn("late_probability", vector_to_array("probability")[1])


# Punctual delays are summed up in percentiles, so that what is known of an invoice's
# age can be taken into account without going back to the history.
_PERCENTILES = [i / 100 for i in range(1, 101)]


def _later(delays: Column, age: Column) -> Column:
    """The delays that an invoice open at this age can still have."""
    return F.filter(delays, lambda d: d > age)


def _known_delays(history: DataFrame) -> Column:
    """The percentiles of all delays in ``history``, as a constant."""
    found = history.agg(F.percentile_approx("delay", _PERCENTILES)).first()[0] or []
    return F.array(*[F.lit(int(d)) for d in found]).cast("array<int>")


def _later_medians(days: DataFrame, *keys: str) -> DataFrame:
    """For every delay that occurs, the exact median of the delays from it on.

    ``days`` counts invoices (``n``) per ``delay``.  Returns the keys,
    ``medians``, an array of ``until, median`` by rising delay, and
    ``invoices``.  An invoice open at some age finds its median at the first
    ``until`` above that age; of an even number of delays the lower middle one
    counts.  Arrays are as long as there are different delays in days.
    """
    counts = days.groupBy(*keys, "delay").agg(F.sum("n").alias("n"))
    falling = Window.partitionBy(*keys).orderBy(F.desc("delay"))
    # "from" counts the delays from this one on, so the median is the last day that half of them reach.
    ranked = counts.withColumn("from", F.sum("n").over(falling))
    grouped = ranked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("delay", "from"))).alias("known"), F.sum("n").alias("invoices"))
    return grouped.select(*keys, F.transform("known", lambda k: F.struct(
        k["delay"].alias("until"),
        F.array_max(F.filter("known", lambda d: d["from"] > F.floor(k["from"] / 2)))["delay"].alias("median"),
    )).alias("medians"), "invoices")


def late_payment_risk(ledger: Ledger, as_of: dt.date | str) -> DataFrame:
    """Open customer invoices with the probability of settling over 30 days late.

    An invoice more than 30 days overdue on ``as_of`` is late for certain.
    One that is overdue by less has outlasted part of the punctual payments,
    which raises its probability accordingly.
    """
    history = settled_history(ledger)
    model = fit_late_payment_model(history, history)
    open_inv = customer_invoices(ledger).where(F.col("amount_residual") > 0)
    punctual = _known_delays(history.where("late = 0"))
    age = F.datediff(F.lit(check_date(as_of)), F.col("due"))
    left = F.coalesce(F.try_divide(F.size(_later(punctual, age)), F.size(punctual)), F.lit(1.0))
    p = F.col("late_probability")
    return score(model, open_inv, history).select(
        "line_id", "partner_id", "company_id", F.col("due").alias("date_maturity"),
        F.col("amount_residual").alias("residual"),
        F.when(age > 30, F.lit(1.0)).otherwise(p / (p + (1 - p) * left)).alias("late_probability"))


def settlement_date_forecast(ledger: Ledger, as_of: dt.date | str) -> DataFrame:
    """Forecast settlement date of every open customer invoice from past delays.

    The forecast is the median of those delays that end after ``as_of``, of
    the same partner and company if there are any, else of the company, else
    of all.  An invoice older than any settled one is expected the next day.
    """
    days = settled_history(ledger).groupBy("partner_id", "company_id", "delay").agg(F.count(F.lit(1)).alias("n"))
    by_pc = _later_medians(days, "partner_id", "company_id").withColumnsRenamed({"medians": "pc", "invoices": "pc_n"})
    by_c = _later_medians(days, "company_id").select("company_id", F.col("medians").alias("c"))
    overall = _later_medians(days).select(F.col("medians").alias("overall"))
    open_inv = customer_invoices(ledger).where(F.col("amount_residual") > 0)
    age = F.datediff(F.lit(check_date(as_of)), F.col("due"))

    def median(medians: Column) -> Column:
        return F.get(F.filter(medians, lambda m: m["until"] > age), F.lit(0))["median"]

    j = (open_inv.join(by_pc, ["partner_id", "company_id"], "left").join(by_c, "company_id", "left")
         .crossJoin(F.broadcast(overall)).select(
             "*", median(F.col("pc")).alias("pc_delay"), median(F.col("c")).alias("c_delay"),
             median(F.col("overall")).alias("all_delay")))
    delay = F.coalesce("pc_delay", "c_delay", "all_delay", age + 1).cast("int")
    basis = (F.when(F.col("pc_delay").isNotNull(), "partner").when(F.col("c_delay").isNotNull(), "company")
             .otherwise("all"))
    return j.select(
        "line_id", "partner_id", "company_id", F.col("due").alias("date_maturity"),
        F.col("amount_residual").alias("residual"), F.date_add("due", delay).alias("forecast_date"),
        delay.alias("expected_delay_days"), basis.alias("basis"),
        F.coalesce("pc_n", F.lit(0)).cast("bigint").alias("history_invoices"),
    )


def settlement_delay_profile(ledger: Ledger) -> DataFrame:
    """Per company and due month, how late settled customer invoices were paid.

    ``invoices`` settled, ``late_invoices`` settled more than 30 days after
    the due date, ``late_share``, the mean and the largest delay in days.
    All exact aggregates, partially aggregated before the shuffle.
    """
    history = settled_history(ledger)
    return history.groupBy("company_id", F.trunc("due", "month").alias("due_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.sum("late").cast("bigint").alias("late_invoices"),
        F.avg("late").alias("late_share"),
        F.avg("delay").cast("double").alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )
