"""Documented column types of the ledger tables.

Money is ``DECIMAL(18,2)``, dates are ``DATE``, timestamps are microsecond
timestamps without a zone (Spark's ``TIMESTAMP_NTZ``), ids are ``BIGINT``.
A table is read with exactly these columns, in this order; a missing or
mistyped column is an error, never a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_IN = T.DecimalType(18, 2)
ID = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "account_move_line": _schema(
        ("id", ID), ("move_id", ID), ("company_id", ID), ("account_id", ID),
        ("partner_id", ID), ("currency_id", ID), ("date", T.DateType()),
        ("date_maturity", T.DateType()), ("ref", T.StringType()), ("name", T.StringType()),
        ("debit", MONEY_IN), ("credit", MONEY_IN), ("amount_residual", MONEY_IN),
        ("create_date", TS), ("write_date", TS),
    ),
    "account_move": _schema(
        ("id", ID), ("name", T.StringType()), ("move_type", T.StringType()),
        ("state", T.StringType()), ("company_id", ID), ("partner_id", ID),
        ("date", T.DateType()), ("invoice_date_due", T.DateType()), ("currency_id", ID),
        ("warehouse_id", ID), ("ref", T.StringType()), ("narration", T.StringType()),
        ("create_date", TS), ("write_date", TS),
    ),
    "account_partial_reconcile": _schema(
        ("id", ID), ("debit_move_id", ID), ("credit_move_id", ID), ("amount", MONEY_IN),
        ("debit_currency_id", ID), ("credit_currency_id", ID), ("company_id", ID),
        ("max_date", T.DateType()), ("create_date", TS),
    ),
    "account_account": _schema(
        ("id", ID), ("code", T.StringType()), ("name", T.StringType()),
        ("internal_type", T.StringType()), ("company_id", ID),
        ("reconcile", T.BooleanType()), ("deprecated", T.BooleanType()),
    ),
    "res_partner": _schema(
        ("id", ID), ("name", T.StringType()), ("is_company", T.BooleanType()),
        ("parent_id", ID), ("company_id", ID), ("email", T.StringType()),
        ("vat", T.StringType()), ("customer_rank", T.IntegerType()),
        ("supplier_rank", T.IntegerType()), ("active", T.BooleanType()),
        ("create_date", TS), ("write_date", TS),
    ),
    "res_partner_res_partner_category_rel": _schema(("partner_id", ID), ("category_id", ID)),
    "res_partner_category": _schema(
        ("id", ID), ("name", T.StringType()), ("parent_id", ID), ("active", T.BooleanType()),
    ),
    "stock_warehouse": _schema(
        ("id", ID), ("code", T.StringType()), ("name", T.StringType()),
        ("company_id", ID), ("active", T.BooleanType()),
    ),
    "res_company": _schema(("id", ID), ("name", T.StringType()), ("currency_id", ID)),
    "res_currency": _schema(("id", ID), ("name", T.StringType()), ("active", T.BooleanType())),
    "res_partner_credit": _schema(
        ("id", ID), ("partner_id", ID), ("company_id", ID), ("valid_from", T.DateType()),
        ("credit_limit", MONEY_IN), ("user_id", ID),
    ),
    "res_users": _schema(("id", ID), ("name", T.StringType()), ("active", T.BooleanType())),
    "account_move_instalment": _schema(("id", ID), ("move_id", ID), ("date_due", T.DateType()), ("amount", MONEY_IN)),
}

# Short attribute names used by :class:`ledgerage.sources.ledger.Ledger`.
LEDGER_TABLES: dict[str, str] = {
    "lines": "account_move_line",
    "moves": "account_move",
    "allocations": "account_partial_reconcile",
    "accounts": "account_account",
    "partners": "res_partner",
    "partner_tags": "res_partner_res_partner_category_rel",
    "categories": "res_partner_category",
    "warehouses": "stock_warehouse",
    "companies": "res_company",
    "currencies": "res_currency",
}

# Tables that only some analyses read; loaded when asked for by attribute name.
EXTRA_TABLES: dict[str, str] = {
    "credit_terms": "res_partner_credit",
    "users": "res_users",
    "instalments": "account_move_instalment",
}

# The fact tables; each of their rows belongs to exactly one ledger.
FACT_TABLES = ("lines", "moves", "allocations")
