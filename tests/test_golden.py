"""Reports on the hand-built ledger against values worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerage.plans import reports as R
from tests import golden
from tests.golden import AS_OF, WIDTH, money

DETAIL = {"RB": R.receivable_detailed, "RF": R.receivable_with_tag_and_depot,
          "PB": R.payable_detailed, "PF": R.payable_with_tag_and_depot}
EXPECTED_SUMMARIES = golden.SUMMARIES
SUMMARY = {"RB": R.receivable_summary, "RF": R.receivable_summary_with_tag_and_depot,
           "PB": R.payable_summary, "PF": R.payable_summary_with_tag_and_depot}


@pytest.mark.parametrize("variant", ["RB", "RF", "PB", "PF"])
def test_summaries(golden, variant):
    rows = SUMMARY[variant](golden, AS_OF, WIDTH).collect()
    got = {r.partner_id: tuple(r[c] for c in ("intv0", "intv1", "intv2", "intv3", "intv4", "intv5", "balance"))
           for r in rows}
    want = {p: tuple(money(x) for x in v) for p, v in EXPECTED_SUMMARIES[variant].items()}
    assert got == want
    names = {r.partner_id: r.partner_name for r in rows}
    assert names == {1: "ACME LTD", 2: "BETA CO"}


@pytest.mark.parametrize("variant,filters,expected", golden.DETAILS,
                         ids=[f"{v}-{sorted(f.items())}" for v, f, _ in golden.DETAILS])
def test_detail_rows(golden, variant, filters, expected):
    rows = DETAIL[variant](golden, AS_OF, WIDTH, **filters).collect()
    got = Counter((int(r.ref[1:]), r.balance) for r in rows)
    assert got == Counter((i, money(b)) for i, b in expected)


def test_payment_and_document_refs(golden):
    rows = R.receivable_detailed(golden, AS_OF, WIDTH).collect()
    refs = Counter(r.ref for r in rows if r.ref.endswith("9"))
    assert refs == Counter({"L9": 1, "M9": 1})


def test_no_due_date_has_balance_but_no_bucket(golden):
    row = [r for r in R.receivable_detailed(golden, AS_OF, WIDTH).collect() if r.ref == "M8"][0]
    assert row.days is None and row.date is None
    assert all(row[f"intv{i}"] == 0 for i in range(6)) and row.balance == money(70)


def test_due_today_is_in_first_bucket(golden):
    row = [r for r in R.receivable_detailed(golden, AS_OF, WIDTH).collect() if r.ref == "L3"][0]
    assert row.days == 0 and row.intv1 == money(-30)


def test_later_payment_lands_in_intv0(golden):
    row = [r for r in R.receivable_detailed(golden, AS_OF, WIDTH).collect() if r.ref == "L13"][0]
    assert row.days == -10 and row.intv0 == money(-10)


def test_basic_detail_order(golden):
    rows = R.receivable_detailed(golden, AS_OF, WIDTH).collect()
    names = [r.partner_name for r in rows]
    assert names == sorted(names, key=lambda n: {"ACME LTD": 0, "BETA CO": 1}[n])
    for name in ("ACME LTD", "BETA CO"):
        dates = [r.date for r in rows if r.partner_name == name]
        dated = [d for d in dates if d is not None]
        # NULL dates come first when dates run newest first.
        assert dates == [None] * (len(dates) - len(dated)) + sorted(dated, reverse=True)


def test_summary_order(golden):
    names = [r.partner_name for r in R.receivable_summary(golden, AS_OF, WIDTH).collect()]
    assert names == sorted(names)


def test_empty_partner_list_gives_no_rows(golden):
    assert R.receivable_detailed(golden, AS_OF, WIDTH, partner_ids=[]).count() == 0


def test_zero_partner_list_means_all(golden):
    a = R.receivable_summary(golden, AS_OF, WIDTH, partner_ids=[0]).collect()
    b = R.receivable_summary(golden, AS_OF, WIDTH).collect()
    assert a == b


@pytest.mark.parametrize("width", [0, -1])
def test_width_below_one_is_rejected(golden, width):
    with pytest.raises(ValueError):
        R.receivable_detailed(golden, AS_OF, width)


def test_basic_variant_takes_no_filters(golden):
    with pytest.raises(TypeError):
        R.receivable_detailed(golden, AS_OF, WIDTH, tag_ids=[1])
