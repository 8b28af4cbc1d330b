"""Hierarchy closure and reconciliation clusters against plain-Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerage.operators.graph import connected_components, reconcile_groups
from ledgerage.operators.hierarchy import partner_hierarchy_closure
from ledgerage.sources.schemas import TABLE_SCHEMAS


def test_hierarchy_matches_walking_the_links(odd_ledger):
    parents = {r.id: r.parent_id for r in odd_ledger.partners.select("id", "parent_id").collect()}
    want = {}
    for pid in parents:
        node, depth = pid, 0
        while parents.get(node) is not None and parents[node] in parents:
            node, depth = parents[node], depth + 1
        want[pid] = (node, depth)
    got = {r.partner_id: (r.top_partner_id, r.depth) for r in partner_hierarchy_closure(odd_ledger).collect()}
    assert got == want


def test_hierarchy_on_made_up_chain(spark, golden):
    # A made-up chain 5 -> 4 -> 3 -> 2 -> 1, a partner with a missing parent, and a root.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, None)]
    names = [f.name for f in TABLE_SCHEMAS["res_partner"].fields]
    data = [tuple({"id": i, "parent_id": p, "active": True}.get(n) for n in names) for i, p in rows]
    partners = spark.createDataFrame(data, TABLE_SCHEMAS["res_partner"])
    got = {r.partner_id: (r.top_partner_id, r.depth)
           for r in partner_hierarchy_closure(golden.replace(partners=partners)).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 6: (6, 0), 7: (7, 0)}


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_reconcile_groups_match_union_find(odd_ledger):
    lines = {}
    for r in odd_ledger.lines.select("id", "debit", "credit").collect():
        lines[r.id] = r.debit - r.credit
    edges = [(r.debit_move_id, r.credit_move_id)
             for r in odd_ledger.allocations.select("debit_move_id", "credit_move_id").collect()
             if r.debit_move_id in lines and r.credit_move_id in lines]
    nodes = {n for e in edges for n in e}
    comp = _components(nodes, edges)
    members = defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)
    want = {n: (c, len(members[c]), sum(lines[m] for m in members[c])) for n, c in comp.items()}
    got = {r.line_id: (r.group_id, r.group_lines, r.group_balance) for r in reconcile_groups(odd_ledger).collect()}
    assert got == want


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_long_chains_are_one_component(spark, order):
    # A made-up chain of 5,000 nodes whose ids run in different orders.
    ids = list(range(5000))
    if order != "ascending":
        ids.reverse() if order == "descending" else random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(7001, 7001)], "src bigint, dst bigint")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(5000), 0), 7001: 7001}
