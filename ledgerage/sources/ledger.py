"""The :class:`Ledger` value and its loaders.

A ledger is the set of ten tables an aging report reads.  The three fact
tables (lines, entries, allocations) may hold several ledgers at once: the
ledger of a row is then named by the columns in :attr:`Ledger.keys`, and
every join and grouping between facts includes those columns, so several
ledgers run in one plan and never net against each other.  The lookup
tables (accounts, partners, tags, depots, companies, currencies) are shared.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerage.sources.schemas import EXTRA_TABLES, FACT_TABLES, LEDGER_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a documented column or stores it with another type."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the documented schema of ``table`` and project it.

    Only the schema is inspected, so no data is read.  Extra columns are
    dropped; missing or mistyped columns raise :class:`SchemaMismatch`.
    """
    expected = TABLE_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"{table}.{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{table}.{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in expected.fields])


# Paths whose stored schema was checked, with their modification time then.
_CHECKED: set[tuple[str, int]] = set()


def _modified(spark: SparkSession, path: str) -> int | None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``{root}/{table}.parquet`` with its documented schema.

    The stored schema is checked when a path is first read and again when it
    has changed.  Listing the files is left to Spark.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    key = (path, _modified(spark, path))
    if key not in _CHECKED:
        conform(spark.read.parquet(path), table)
        _CHECKED.add(key)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


@dataclasses.dataclass(frozen=True)
class Ledger:
    """The tables of one or more ledgers, as lazy DataFrames.

    ``keys`` names the columns of ``lines``, ``moves`` and ``allocations``
    that tell which ledger a row belongs to; it is empty for a single ledger.
    """

    lines: DataFrame
    moves: DataFrame
    allocations: DataFrame
    accounts: DataFrame
    partners: DataFrame
    partner_tags: DataFrame | None = None
    categories: DataFrame | None = None
    warehouses: DataFrame | None = None
    companies: DataFrame | None = None
    currencies: DataFrame | None = None
    credit_terms: DataFrame | None = None
    users: DataFrame | None = None
    instalments: DataFrame | None = None
    keys: tuple[str, ...] = ()

    def require(self, *names: str) -> None:
        missing = [n for n in names if getattr(self, n) is None]
        if missing:
            raise ValueError(f"ledger lacks table(s): {', '.join(missing)}")

    def replace(self, **changes) -> Ledger:
        return dataclasses.replace(self, **changes)

    def by_company(self, companies: Sequence[int] | None = None) -> Ledger:
        """One ledger per company, all in one plan.

        With ``companies=None`` every company is a ledger, keyed by the
        ``company_id`` the fact rows already carry.  With a list, ledgers are
        taken in list order; a company listed twice is a second ledger, so
        its rows come out twice.  The list becomes a small lookup table of
        ``(ledger_pos, company_id)`` joined to the facts.
        """
        if self.keys:
            raise ValueError("ledger is already split")
        if companies is None:
            return self.replace(keys=("company_id",))
        spark = self.lines.sparkSession
        chosen = spark.createDataFrame(
            [(pos, int(c)) for pos, c in enumerate(companies)],
            T.StructType([
                T.StructField("ledger_pos", T.IntegerType(), False),
                T.StructField("company_id", T.LongType(), False),
            ]),
        )
        # The lookup has one row per requested ledger, a size the caller fixes.
        pick = F.broadcast(chosen)
        facts = {name: getattr(self, name).join(pick, "company_id") for name in FACT_TABLES}
        return self.replace(keys=("ledger_pos", "company_id"), **facts)


def load_ledger(spark: SparkSession, root: str, tables: Sequence[str] | None = None, extra: Sequence[str] = ()) -> Ledger:
    """Load a ledger stored as ``{root}/{table}.parquet`` files.

    ``tables`` restricts loading to some attribute names of :class:`Ledger`
    (the five core tables are always loaded); the rest stay ``None``.
    ``extra`` adds tables that only some analyses read: ``credit_terms``,
    ``users``, ``instalments``.
    """
    core = ("lines", "moves", "allocations", "accounts", "partners")
    wanted = set(LEDGER_TABLES) if tables is None else set(core) | set(tables)
    frames = {
        attr: read_table(spark, root, table)
        for attr, table in LEDGER_TABLES.items()
        if attr in wanted
    } | {attr: read_table(spark, root, EXTRA_TABLES[attr]) for attr in extra}
    return Ledger(**frames)


def ledger_from_catalog(spark: SparkSession, database: str) -> Ledger:
    """Load a ledger whose tables are registered in a catalog database."""
    frames = {
        attr: conform(spark.table(f"{database}.{table}"), table)
        for attr, table in LEDGER_TABLES.items()
    }
    return Ledger(**frames)
