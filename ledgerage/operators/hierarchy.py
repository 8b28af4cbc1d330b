"""Partner hierarchy: every partner's top-level commercial entity.

Pointer jumping: each partner keeps a pointer to its farthest known
ancestor and the number of links to it; every round replaces the pointer
with the pointer's pointer, so a chain of length d resolves in about
log2(d) rounds.  Each round is checkpointed to the shared folder so the
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.session import cut_lineage
from ledgerage.sources.ledger import Ledger

MAX_ROUNDS = 64


def partner_hierarchy_closure(ledger: Ledger) -> DataFrame:
    """``partner_id, top_partner_id, depth``, one row per partner.

    A parent that does not exist ends the chain, as does a missing parent.
    """
    partners = ledger.partners.select(F.col("id").alias("partner_id"), "parent_id")
    ids = ledger.partners.select(F.col("id").alias("parent_id"), F.lit(True).alias("_parent_exists"))
    start = partners.join(ids, "parent_id", "left").select(
        "partner_id",
        F.when(F.col("_parent_exists"), F.col("parent_id")).otherwise(F.col("partner_id")).alias("ptr"),
        F.when(F.col("_parent_exists"), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
    )
    state = cut_lineage(start)
    for _ in range(MAX_ROUNDS):
        nxt = state.alias("a").join(state.alias("b"), F.col("a.ptr") == F.col("b.partner_id")).select(
            F.col("a.partner_id"),
            F.col("b.ptr").alias("ptr"),
            (F.col("a.depth") + F.col("b.depth")).alias("depth"),
            (F.col("b.ptr") != F.col("a.ptr")).alias("_moved"),
        )
        nxt = cut_lineage(nxt)
        if nxt.where("_moved").isEmpty():
            return nxt.select("partner_id", F.col("ptr").alias("top_partner_id"), F.col("depth").cast("int"))
        state = nxt.drop("_moved")
    raise RuntimeError("partner parent links did not resolve; they may contain a cycle")
