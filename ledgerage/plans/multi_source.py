"""Reports over ledgers kept apart, for example one folder or database per entity.

Unlike :meth:`ledgerage.sources.ledger.Ledger.by_company`, which splits one
set of tables by company, these ledgers each have their own lookup tables, so
they are reported one by one and appended in one lazy plan.  Rows carry the
ledger's position in the list; each ledger's rows keep their own order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.sources.ledger import Ledger


def run_each(ledgers: Sequence[Ledger], report: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """``report(ledger, *args, **kwargs)`` for every ledger, appended with a ``ledger`` column.

    Passing the same ledger twice gives its rows twice.
    """
    if not ledgers:
        raise ValueError("no ledger given")
    parts = [report(ledger, *args, **kwargs) for ledger in ledgers]
    labelled = [df.select(F.lit(pos).alias("ledger"), *df.columns) for pos, df in enumerate(parts)]
    return reduce(DataFrame.unionByName, labelled)
