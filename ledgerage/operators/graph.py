"""Connected components, and the reconciliation clusters of a ledger.

Components come from alternating two steps until nothing changes: the large
star links every larger neighbour of a node to the smallest one, the small
star does so for the smaller neighbours.  The number of rounds grows with the
logarithm of a component's size, whatever the order of its ids.  Both steps
group by node and join the result back, so a node with very many neighbours
is combined before the shuffle and split by skew handling after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.money import MONEY, sum_money
from ledgerage.session import cut_lineage
from ledgerage.sources.ledger import Ledger


def line_edges(ledger: Ledger) -> DataFrame:
    """Every allocation whose two lines exist: ``src, dst``."""
    ids = ledger.lines.select(F.col("id")).distinct()
    return (ledger.allocations.select(F.col("debit_move_id").alias("src"), F.col("credit_move_id").alias("dst"))
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    linked = edges.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).where("src > dst")
    return linked.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node id of each node's component.

    ``edges`` has ``src`` and ``dst``; direction, repeats and loops do not
    matter.  Nodes without an edge are not listed, but one with a loop is.
    """
    start = cut_lineage(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    edges, state = start.where("src > dst"), None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        last, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == last:
            break
    labels = edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    roots = edges.unionByName(start.where("src = dst").join(edges, "src", "left_anti")).select("dst").distinct()
    return labels.unionByName(roots.select(F.col("dst").alias("node"), F.col("dst").alias("label")))


def reconcile_groups(ledger: Ledger) -> DataFrame:
    """``line_id, group_id, group_lines, group_balance`` for every line with an allocation."""
    comp = connected_components(line_edges(ledger))
    amounts = ledger.lines.groupBy(F.col("id").alias("node")).agg(
        (F.max("debit") - F.max("credit")).alias("amount"))
    members = comp.join(amounts, "node")
    groups = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("group_lines"), sum_money("amount").alias("group_balance"))
    return comp.join(groups, "label").select(
        F.col("node").alias("line_id"), F.col("label").alias("group_id"),
        F.col("group_lines").cast("bigint"), F.col("group_balance").cast(MONEY),
    )
