"""Receivable and payable aging on Spark.

The package turns double-entry ledger tables into aging reports: open
invoices and bills, payments netted against their allocations, every open
amount sorted into six overdue buckets.  Everything is a lazy DataFrame
transformation planned by Catalyst; no Python UDF runs in a report.

Layout:

* ``ledgerage.sources``   -- table schemas and the :class:`Ledger` loader
* ``ledgerage.functions`` -- column expressions (money, buckets, names)
* ``ledgerage.operators`` -- the report stages and ledger checks
* ``ledgerage.plans``     -- reports, roll-ups, analytics and writers
* ``ledgerage.streaming`` -- incremental and streaming jobs
"""

from ledgerage.operators.rules import PB, PF, RB, RF, VARIANTS, Variant
from ledgerage.sources.ledger import Ledger, load_ledger

__all__ = ["Ledger", "load_ledger", "Variant", "RB", "RF", "PB", "PF", "VARIANTS"]
