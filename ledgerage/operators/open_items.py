"""From ledger tables to open items.

The stages, each a DataFrame-to-DataFrame function:

1. :func:`payment_rows` -- every credit on a receivable account, or debit on
   a payable one (credit notes count too).
2. :func:`allocation_rows` -- allocations qualified by the variant's rule on
   one of their two lines, negated.
3. :func:`payment_netting` -- payment amount plus negated allocations per
   line: the unapplied remainder.
4. :func:`unapplied_payments` -- remainders over one cent, as negative items
   dated by the line's posting date.
5. :func:`open_documents` -- posted lines the ledger still shows as open,
   dated by their due date.
6. :func:`open_items` -- both kinds stacked; a line may be both.

Every stage takes one variant or several.  With several, ``variant`` is a
key column: each stage scans the line table once for all of them, and the
joins that bring in line and entry attributes run once for all variants
together.

The line extract may deliver a line twice (as identical rows).  Rather than
deduplicate the whole line table up front, each stage removes repeats right
after the join that brings line attributes in, grouped on the join key plus
the line id, so removing them costs no extra shuffle.

An optional currency filter is applied *before* netting, to payment lines by
their own currency and to allocations by the variant's allocation currency
column (see :func:`ledgerage.operators.filters.currency_scenarios`).  Its
value travels as a ``currency_filter`` key column, so one plan can compute
the report for every currency at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerage.functions.money import MONEY, cent
from ledgerage.operators.filters import apply_currency, listed_accounts, listed_warehouses
from ledgerage.operators.lookup import is_large, rows_that_may_match
from ledgerage.operators.rules import Variant, variant
from ledgerage.sources.ledger import Ledger

ITEM_COLUMNS = (
    "variant", "source", "line_id", "move_id", "partner_id", "company_id", "account_id", "warehouse_id",
    "date", "ref", "residual",
)

Variants = Variant | str | Sequence[Variant | str]


def as_variants(v: Variants) -> list[Variant]:
    if isinstance(v, (Variant, str)):
        return [variant(v)]
    out = [variant(x) for x in v]
    if not out or len({x.name for x in out}) != len(out):
        raise ValueError("variants must be a non-empty list without repeats")
    return out


def item_keys(ledger: Ledger, scenarios: DataFrame | None) -> list[str]:
    """Key columns items carry: the ledger keys, then the currency filter value."""
    return list(ledger.keys) + (["currency_filter"] if scenarios is not None else [])


def _line_company(ledger: Ledger) -> list[str]:
    # The line's company is an item attribute unless it already is a ledger key.
    return [] if "company_id" in ledger.keys else ["company_id"]


def _tag(rows: DataFrame, tests: list[tuple[Variant, Column | None]]) -> DataFrame:
    """Add ``variant``: one copy of each row per variant whose test it passes."""
    if len(tests) == 1:
        v, t = tests[0]
        kept = rows if t is None else rows.where(t)
        return kept.withColumn("variant", F.lit(v.name))
    names = [F.when(t, F.lit(v.name)) if t is not None else F.lit(v.name) for v, t in tests]
    tagged = rows.withColumn("variant", F.explode(F.array(*names)))
    if all(t is None for _, t in tests):
        return tagged
    return tagged.where(F.col("variant").isNotNull())


def _per_variant(values: dict[str, Column]) -> Column:
    """The expression belonging to the row's own variant."""
    if len(values) == 1:
        return next(iter(values.values()))
    expr = None
    for name, value in values.items():
        cond = F.col("variant") == name
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def on_side_accounts(ledger: Ledger, side: str) -> DataFrame:
    """``account_id`` of accounts whose internal_type is exactly ``side``."""
    return ledger.accounts.where(F.col("internal_type") == side).select(F.col("id").alias("account_id"))


def on_side_lines(ledger: Ledger, side: str) -> DataFrame:
    # The chart of accounts is a fixed lookup (tens to thousands of rows).  It
    # is broadcast explicitly: a shuffle keyed on the few account ids would
    # send each account's lines to one task.
    return ledger.lines.join(F.broadcast(on_side_accounts(ledger, side)), "account_id", "left_semi")


def typed_lines(ledger: Ledger, sides: set[str]) -> DataFrame:
    """Lines on accounts of the given types, with the account's ``internal_type``.

    Accounts are unique by id, so the join adds no rows; it is broadcast for
    the same reason as in :func:`on_side_lines`.
    """
    accounts = ledger.accounts.where(F.col("internal_type").isin(sorted(sides))).select(
        F.col("id").alias("account_id"), "internal_type")
    return ledger.lines.join(F.broadcast(accounts), "account_id")


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests)


def payment_rows(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None) -> DataFrame:
    """``(keys, variant, line_id, amount)`` of payment lines; a repeated line repeats.

    One scan of the lines serves every variant asked for.
    """
    vs = as_variants(v)
    tests = [(x, (F.col("internal_type") == x.side) & (F.col(x.payment_column) != 0)) for x in vs]
    lines = typed_lines(ledger, {x.side for x in vs}).where(_any([t for _, t in tests]))
    rows = _tag(lines, tests).select(
        *ledger.keys, "variant", F.col("id").alias("line_id"),
        _per_variant({x.name: F.col(x.payment_column) for x in vs}).alias("amount"), "currency_id")
    return apply_currency(rows, "currency_id", scenarios).drop("currency_id")


def payment_lines(ledger: Ledger, side: str) -> DataFrame:
    """Payment amount per distinct line on one side: ``(keys, line_id, amount)``."""
    v = {"receivable": "RB", "payable": "PB"}[side]
    rows = payment_rows(ledger, v)
    return rows.groupBy(*ledger.keys, "line_id").agg(F.max("amount").cast(MONEY).alias("amount"))


def allocation_rows(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None) -> DataFrame:
    """``(keys, variant, line_id, applied)``: each qualifying allocation, negated.

    ``line_id`` is the variant's group key; it need not exist as a line.
    The qualifying line must exist, be on side and pass the variant's test.
    Variants that qualify by the same allocation column share one pass over
    the lines and the allocations.
    """
    by_key: dict[str, list[Variant]] = {}
    for x in as_variants(v):
        by_key.setdefault(x.qualifying_key, []).append(x)
    parts = []
    for qkey, group in by_key.items():
        accounts = F.broadcast(ledger.accounts.where(F.col("internal_type").isin(sorted({x.side for x in group})))
                               .select(F.col("id").alias("account_id"), "internal_type"))
        lines = ledger.lines.join(accounts, "account_id")
        tests = []
        for x in group:
            test = F.col("internal_type") == x.side
            if x.qualifying_line() is not None:
                test = test & x.qualifying_line()
            tests.append((x, test))
        on = [*ledger.keys, qkey]
        lines = lines.where(_any([t for _, t in tests])).withColumnRenamed("id", qkey)
        if len(group) == 1:
            qualified = _tag(ledger.allocations.join(lines.select(*on), on, "left_semi"), [(group[0], None)])
        else:
            # One row per line with a flag per variant: allocations are copied only after the join.
            flags = lines.groupBy(*on).agg(*[F.bool_or(t).alias(f"_{x.name}") for x, t in tests])
            qualified = _tag(ledger.allocations.join(flags, on), [(x, F.col(f"_{x.name}")) for x in group])
        rows = qualified.select(
            *ledger.keys,
            "variant",
            _per_variant({x.name: F.col(x.group_key) for x in group}).alias("line_id"),
            (-F.col("amount")).alias("applied"),
            _per_variant({x.name: F.col(x.allocation_currency) for x in group}).alias("currency_id"),
        )
        parts.append(apply_currency(rows, "currency_id", scenarios).drop("currency_id"))
    return reduce(DataFrame.unionByName, parts)


def allocation_totals(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None) -> DataFrame:
    """Negated sum of qualifying allocations per variant and payment line."""
    keys = item_keys(ledger, scenarios)
    return (
        allocation_rows(ledger, v, scenarios)
        .groupBy(*keys, "variant", "line_id")
        .agg(F.sum("applied").cast(MONEY).alias("applied"))
    )


def payment_netting(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None) -> DataFrame:
    """Unapplied remainder per variant and line: payment amount plus negated allocations.

    One grouping over both inputs; a repeated payment line counts once
    because its amount enters through ``max``.  Lines present in either
    input appear; remainders of 0 are kept.
    """
    keys = item_keys(ledger, scenarios)
    none = F.lit(None).cast(T.DecimalType(18, 2))
    paid = payment_rows(ledger, v, scenarios).select(
        *keys, "variant", "line_id", F.col("amount").alias("paid"), none.alias("applied"))
    applied = allocation_rows(ledger, v, scenarios).select(
        *keys, "variant", "line_id", none.alias("paid"), "applied")
    return (
        paid.unionByName(applied)
        .groupBy(*keys, "variant", "line_id")
        .agg(
            (F.coalesce(F.max("paid"), F.lit(0)) + F.coalesce(F.sum("applied"), F.lit(0)))
            .cast(MONEY)
            .alias("payment_residual")
        )
    )


def posted_moves(ledger: Ledger, move_types: tuple[str, ...] | None = None) -> DataFrame:
    moves = ledger.moves.where(F.col("state") == "posted")
    if move_types is not None:
        moves = moves.where(F.col("move_type").isin(list(move_types)))
    return moves


def unapplied_payments(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None,
                       account_ids: list[int] | None = None) -> DataFrame:
    """Remainders over one cent as negative items dated by the line's date."""
    vs = as_variants(v)
    keys = item_keys(ledger, scenarios)
    rem = payment_netting(ledger, vs, scenarios).where(F.abs(F.col("payment_residual")) > cent())
    lines = ledger.lines.select(
        *ledger.keys, F.col("id").alias("line_id"), "move_id", "partner_id", *_line_company(ledger),
        "account_id", "date", "ref",
    )
    if is_large(ledger.lines):
        # Few payments have a remainder, so don't shuffle every line for them.
        lines = rows_that_may_match(lines, rem, [*ledger.keys, "line_id"])
    items = rem.join(lines, [*ledger.keys, "line_id"]).dropDuplicates([*keys, "variant", "line_id"])
    posted_only = [x.name for x in vs if x.payment_posted]
    if posted_only:
        posted = posted_moves(ledger).select(*ledger.keys, F.col("id").alias("move_id"))
        if len(posted_only) == len(vs):
            items = items.join(posted, [*ledger.keys, "move_id"], "left_semi")
        else:
            # Entries are unique by id, so the outer join adds no rows.
            flagged = posted.withColumn("_posted", F.lit(True))
            items = items.join(flagged, [*ledger.keys, "move_id"], "left").where(
                F.col("_posted").isNotNull() | ~F.col("variant").isin(posted_only))
    if account_ids is not None:
        items = items.join(listed_accounts(ledger, account_ids), "account_id", "left_semi")
    return items.select(
        *keys,
        "variant",
        F.lit("payment").alias("source"),
        "line_id",
        "move_id",
        "partner_id",
        *_line_company(ledger),
        "account_id",
        F.lit(None).cast(T.LongType()).alias("warehouse_id"),
        "date",
        "ref",
        (-F.col("payment_residual")).cast(MONEY).alias("residual"),
    )


def open_documents(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None,
                   account_ids: list[int] | None = None, depot_ids: list[int] | None = None) -> DataFrame:
    """Posted on-side lines still open, dated by ``date_maturity``, labelled by entry name."""
    vs = as_variants(v)
    keys = item_keys(ledger, scenarios)
    tests = [(x, (F.col("internal_type") == x.side) & x.document_line()) for x in vs]
    lines = typed_lines(ledger, {x.side for x in vs}).where(_any([t for _, t in tests]))
    if account_ids is not None:
        lines = lines.join(listed_accounts(ledger, account_ids), "account_id", "left_semi")
    tagged = _tag(lines, tests).select(
        *ledger.keys, "variant", F.col("id").alias("line_id"), "move_id", "partner_id",
        *_line_company(ledger), "account_id", "currency_id", F.col("date_maturity").alias("date"),
        _per_variant({x.name: x.document_amount() for x in vs}).alias("residual"),
    )
    docs = apply_currency(tagged, "currency_id", scenarios)
    types = {x.name: x.document_move_types for x in vs}
    shared = next(iter(types.values())) if len(set(types.values())) == 1 else None
    moves = posted_moves(ledger, shared).select(
        *ledger.keys, F.col("id").alias("move_id"), F.col("name").alias("ref"), "warehouse_id", "move_type")
    if depot_ids is not None:
        moves = moves.join(listed_warehouses(ledger, depot_ids), "warehouse_id", "left_semi")
    docs = docs.join(moves, [*ledger.keys, "move_id"])
    if len(set(types.values())) > 1:
        allowed = [(F.col("variant") == name) if t is None
                   else (F.col("variant") == name) & F.col("move_type").isin(list(t))
                   for name, t in types.items()]
        docs = docs.where(reduce(lambda a, b: a | b, allowed))
    # Grouping on the join key plus the line id keeps the join's partitioning.
    docs = docs.dropDuplicates([*keys, "move_id", "variant", "line_id"])
    return docs.select(
        *keys,
        "variant",
        F.lit("document").alias("source"),
        "line_id",
        "move_id",
        "partner_id",
        *_line_company(ledger),
        "account_id",
        "warehouse_id",
        "date",
        "ref",
        F.col("residual").cast(MONEY).alias("residual"),
    )


def open_items(ledger: Ledger, v: Variants, scenarios: DataFrame | None = None,
               account_ids: list[int] | None = None, depot_ids: list[int] | None = None) -> DataFrame:
    """Unapplied payments and open documents, duplicates kept.

    ``depot_ids`` filters documents only: payments carry no depot, so every
    depot's report keeps all of them.  ``account_ids`` applies to payments
    after netting.
    """
    pay = unapplied_payments(ledger, v, scenarios, account_ids)
    docs = open_documents(ledger, v, scenarios, account_ids, depot_ids)
    return pay.unionByName(docs)
