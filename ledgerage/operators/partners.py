"""Partner lookups used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.names import display_name
from ledgerage.sources.ledger import Ledger


def company_partner_labels(ledger: Ledger, with_sort_name: bool = False) -> DataFrame:
    """Partners the reports show (``is_company`` true) with their display name.

    ``sort_name`` (the stored name) is kept on request: detail reports order
    by it, not by the upper-cased name they print.
    """
    cols = [F.col("id").alias("partner_id"), display_name("name").alias("partner_name")]
    if with_sort_name:
        cols.append(F.col("name").alias("sort_name"))
    return ledger.partners.where(F.col("is_company").eqNullSafe(True)).select(*cols)
