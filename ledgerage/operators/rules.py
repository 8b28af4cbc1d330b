"""The four aging variants as rule records.

All eight reports are one computation with different settings.  Each
variant fixes which side of the ledger it reads, how allocations qualify,
which lines count as open documents and how the detail is ordered.  The
variants are deliberately *not* mirror images of each other; tidying them
into one symmetric rule changes the answers.

* ``RB`` -- receivable, basic: the customer aging detail and summary.
* ``RF`` -- receivable, filtered: the same under partner, tag, account,
  depot and currency filters.
* ``PB`` -- payable, basic: the vendor aging detail and summary.
* ``PF`` -- payable, filtered.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerage.functions.money import cent


@dataclasses.dataclass(frozen=True)
class Variant:
    name: str
    # Account internal_type the variant reads: 'receivable' or 'payable'.
    side: str
    # Line column holding a payment amount on that side.
    payment_column: str
    # Allocation column naming the payment line an allocation settles.
    group_key: str
    # Allocation column naming the line that must be on side to qualify.
    qualifying_key: str
    # Further test on the qualifying line, or None.
    qualifying_test: str | None
    # Allocation currency column tested by the currency filter.
    allocation_currency: str
    # Whether an unapplied payment's entry must be posted.
    payment_posted: bool
    # Entry move types a document may have; None means any.
    document_move_types: tuple[str, ...] | None
    # Test on amount_residual: 'nonzero', 'positive' or 'over_cent'.
    document_residual_test: str
    # Whether a document line needs a non-zero credit.
    document_needs_credit: bool
    # Whether a document reports |amount_residual| instead of the signed value.
    document_absolute: bool
    # Whether the detail is ordered by date (descending) after the name.
    order_by_date: bool
    # Whether the variant takes the five optional filters.
    filtered: bool

    def qualifying_line(self) -> Column | None:
        if self.qualifying_test == "debit_nonzero":
            return F.col("debit") != 0
        if self.qualifying_test == "credit_zero":
            return F.col("credit") == 0
        return None

    def document_line(self) -> Column:
        res = F.col("amount_residual")
        if self.document_residual_test == "nonzero":
            test = res != 0
        elif self.document_residual_test == "positive":
            test = res > 0
        else:
            test = F.abs(res) > cent()
        if self.document_needs_credit:
            test = test & (F.col("credit") != 0)
        return test

    def document_amount(self) -> Column:
        res = F.col("amount_residual")
        return F.abs(res) if self.document_absolute else res


RB = Variant(
    name="RB", side="receivable", payment_column="credit",
    group_key="credit_move_id", qualifying_key="debit_move_id", qualifying_test="debit_nonzero",
    allocation_currency="credit_currency_id", payment_posted=False,
    document_move_types=("out_invoice",), document_residual_test="nonzero",
    document_needs_credit=False, document_absolute=False, order_by_date=True, filtered=False,
)
RF = Variant(
    name="RF", side="receivable", payment_column="credit",
    group_key="credit_move_id", qualifying_key="debit_move_id", qualifying_test="credit_zero",
    allocation_currency="credit_currency_id", payment_posted=True,
    document_move_types=None, document_residual_test="positive",
    document_needs_credit=False, document_absolute=False, order_by_date=False, filtered=True,
)
PB = Variant(
    name="PB", side="payable", payment_column="debit",
    group_key="debit_move_id", qualifying_key="debit_move_id", qualifying_test=None,
    allocation_currency="debit_currency_id", payment_posted=True,
    document_move_types=None, document_residual_test="over_cent",
    document_needs_credit=True, document_absolute=True, order_by_date=True, filtered=False,
)
PF = Variant(
    name="PF", side="payable", payment_column="debit",
    group_key="debit_move_id", qualifying_key="credit_move_id", qualifying_test=None,
    allocation_currency="debit_currency_id", payment_posted=True,
    document_move_types=None, document_residual_test="over_cent",
    document_needs_credit=True, document_absolute=True, order_by_date=False, filtered=True,
)

VARIANTS: dict[str, Variant] = {v.name: v for v in (RB, RF, PB, PF)}


def variant(v: Variant | str) -> Variant:
    if isinstance(v, Variant):
        return v
    try:
        return VARIANTS[v]
    except KeyError:
        raise ValueError(f"unknown variant {v!r}; expected one of {sorted(VARIANTS)}") from None
