"""Reference SQL for the jobs, written for DuckDB over the ledger tables.

The statements restate each job's rules independently of the DataFrame
code; the tests run both over the same tables and compare the results.
Tables must be registered as views under their own names.  The per-variant
open-item statements (``*_items.sql``) are the building blocks; the
functions below wrap them into the reports and analyses.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

AS_OF = "2025-12-31"
WIDTH = 30
AMOUNTS = ("intv0", "intv1", "intv2", "intv3", "intv4", "intv5", "balance")
DETAIL = "partner_id, partner_name, days, date, ref, " + ", ".join(AMOUNTS)
SUMMARY = "partner_id, partner_name, " + ", ".join(AMOUNTS)
# Company-partner display name; DuckDB upper-cases ß to ẞ where the reports print SS.
NAME = "upper(replace(p.name, 'ß', 'ss'))"


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _sums(prefix: str = "") -> str:
    return ", ".join(f"CAST(COALESCE(SUM({prefix}{c}), 0) AS DECIMAL(38,2)) AS {c}" for c in AMOUNTS)


def items(variant: str) -> str:
    """Open items of one variant with filters off."""
    return load(f"{variant.lower()}_items")


def aged(variant: str, as_of: str = AS_OF, width: int = WIDTH) -> str:
    return (load("aged_items").replace("{as_of}", as_of).replace("{width}", str(width))
            .replace("{items}", items(variant)))


def detail_rows(variant: str, as_of: str = AS_OF, width: int = WIDTH) -> str:
    """Detail rows plus the item's source, line, company, account and depot."""
    return (f"SELECT a.partner_id, {NAME} AS partner_name, p.name AS sort_name, a.days, a.item_date AS date, "
            f"a.ref, {', '.join('a.' + c for c in AMOUNTS)}, a.source, a.line_id, a.company_id, a.account_id, "
            f"a.warehouse_id FROM ({aged(variant, as_of, width)}) a JOIN res_partner p ON p.id = a.partner_id "
            f"WHERE p.is_company")


def detail(variant: str, as_of: str = AS_OF, width: int = WIDTH) -> str:
    return f"SELECT {DETAIL} FROM ({detail_rows(variant, as_of, width)}) d"


def summary(variant: str, as_of: str = AS_OF, width: int = WIDTH) -> str:
    return (f"SELECT partner_id, partner_name, {_sums()} FROM ({detail_rows(variant, as_of, width)}) d "
            f"GROUP BY partner_id, partner_name")


def _per_variant(fmt: str, variants=("RB", "RF", "PB", "PF")) -> str:
    return " UNION ALL ".join(fmt.format(v=v, items=items(v), aged=aged(v)) for v in variants)


def unapplied_payments() -> str:
    return _per_variant("SELECT '{v}' AS variant, line_id, partner_id, item_date AS date, ref, "
                        "CAST(residual AS DECIMAL(38,2)) AS residual FROM ({items}) i WHERE source = 'payment'")


def open_documents() -> str:
    return _per_variant("SELECT '{v}' AS variant, line_id, partner_id, item_date AS date, ref, "
                        "CAST(residual AS DECIMAL(38,2)) AS residual FROM ({items}) i WHERE source = 'document'")


def item_ages_and_buckets() -> str:
    return _per_variant("SELECT '{v}' AS variant, source, line_id, partner_id, days, item_date AS date, ref, "
                        + ", ".join(AMOUNTS) + " FROM ({aged}) a")


def _totals_by(variants, key_sql: str, grid: str, key: str) -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{v}' AS variant, * FROM ({detail_rows(v)}) d" for v in variants)
    return (f"WITH r AS ({rows}), t AS (SELECT variant, {key_sql} AS {key}, COUNT(*) AS items, "
            f"{', '.join(f'SUM({c}) AS {c}' for c in AMOUNTS)} FROM r GROUP BY 1, 2) "
            f"SELECT g.variant, g.{key}, CAST(COALESCE(t.items, 0) AS BIGINT) AS items, "
            + ", ".join(f"CAST(COALESCE(t.{c}, 0) AS DECIMAL(38,2)) AS {c}" for c in AMOUNTS)
            + f" FROM ({grid}) g LEFT JOIN t ON t.variant = g.variant AND t.{key} = g.{key}")


def aging_bucket_totals() -> str:
    rows = " UNION ALL ".join(f"SELECT '{v}' AS variant, * FROM ({detail_rows(v)}) d" for v in ("RB", "RF", "PB", "PF"))
    return (f"WITH r AS ({rows}), g AS (SELECT * FROM (VALUES ('RB'), ('RF'), ('PB'), ('PF')) v(variant)) "
            f"SELECT g.variant, CAST(COUNT(r.variant) AS BIGINT) AS items, "
            f"CAST(COUNT(DISTINCT r.partner_id) AS BIGINT) AS partners, {_sums('r.')} "
            f"FROM g LEFT JOIN r ON r.variant = g.variant GROUP BY g.variant")


def aging_by_account() -> str:
    grid = ("SELECT CASE WHEN internal_type = 'receivable' THEN 'RF' ELSE 'PF' END AS variant, id AS account_id "
            "FROM account_account WHERE internal_type IN ('receivable', 'payable')")
    return _totals_by(("RF", "PF"), "account_id", grid, "account_id")


def aging_by_tag() -> str:
    links = "(SELECT DISTINCT partner_id, category_id FROM res_partner_res_partner_category_rel)"
    rows = " UNION ALL ".join(f"SELECT '{v}' AS variant, * FROM ({detail_rows(v)}) d" for v in ("RF", "PF"))
    grid = "SELECT v.variant, c.id AS category_id FROM res_partner_category c, (VALUES ('RF'), ('PF')) v(variant)"
    return (f"WITH r AS ({rows}), t AS (SELECT r.variant, l.category_id, COUNT(*) AS items, "
            f"{', '.join(f'SUM(r.{c}) AS {c}' for c in AMOUNTS)} FROM r JOIN {links} l ON l.partner_id = r.partner_id "
            f"GROUP BY 1, 2) SELECT g.variant, g.category_id, CAST(COALESCE(t.items, 0) AS BIGINT) AS items, "
            + ", ".join(f"CAST(COALESCE(t.{c}, 0) AS DECIMAL(38,2)) AS {c}" for c in AMOUNTS)
            + f" FROM ({grid}) g LEFT JOIN t ON t.variant = g.variant AND t.category_id = g.category_id")


def aging_by_depot() -> str:
    rows = " UNION ALL ".join(f"SELECT '{v}' AS variant, * FROM ({detail_rows(v)}) d" for v in ("RF", "PF"))
    grid = "SELECT v.variant, w.id AS warehouse_id FROM stock_warehouse w, (VALUES ('RF'), ('PF')) v(variant)"
    return (f"WITH r AS ({rows}) SELECT g.variant, g.warehouse_id, CAST(COUNT(r.variant) AS BIGINT) AS items, "
            f"{_sums('r.')} FROM ({grid}) g LEFT JOIN r ON r.variant = g.variant AND "
            f"(r.source = 'payment' OR r.warehouse_id = g.warehouse_id) GROUP BY g.variant, g.warehouse_id")


def variant_differences(basic: str, filtered: str) -> str:
    a, b = basic.lower(), filtered.lower()
    return (f"WITH x AS (SELECT partner_id, date, ref, balance, 1 AS a, 0 AS b FROM ({detail(basic)}) d "
            f"UNION ALL SELECT partner_id, date, ref, balance, 0, 1 FROM ({detail(filtered)}) d) "
            f"SELECT partner_id, date, ref, balance, CAST(SUM(a) AS BIGINT) AS {a}_count, "
            f"CAST(SUM(b) AS BIGINT) AS {b}_count FROM x GROUP BY partner_id, date, ref, balance "
            f"HAVING SUM(a) <> SUM(b)")


def items_dropped_by_partner() -> str:
    rows = _per_variant("SELECT '{v}' AS variant, partner_id, residual FROM ({items}) i")
    return (f"WITH i AS ({rows}), x AS (SELECT i.variant, i.residual, CASE WHEN i.partner_id IS NULL THEN 'null' "
            f"WHEN p.id IS NULL THEN 'unknown' WHEN p.is_company IS NOT TRUE THEN 'not_company' END AS reason "
            f"FROM i LEFT JOIN res_partner p ON p.id = i.partner_id) "
            f"SELECT variant, reason, CAST(COUNT(*) AS BIGINT) AS items, CAST(SUM(residual) AS DECIMAL(38,2)) AS balance "
            f"FROM x WHERE reason IS NOT NULL GROUP BY variant, reason")


def partner_net_position() -> str:
    return (f"WITH r AS ({summary('RB')}), p AS ({summary('PB')}), "
            f"u AS (SELECT partner_id, partner_name, balance AS rb, 0 AS pb FROM r "
            f"UNION ALL SELECT partner_id, partner_name, 0, balance FROM p) "
            f"SELECT partner_id, MAX(partner_name) AS partner_name, CAST(SUM(rb) AS DECIMAL(38,2)) AS receivable_balance, "
            f"CAST(SUM(pb) AS DECIMAL(38,2)) AS payable_balance, CAST(SUM(rb) - SUM(pb) AS DECIMAL(38,2)) AS net_balance "
            f"FROM u GROUP BY partner_id")


def top_overdue_partners() -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY intv5 DESC, partner_id) AS INTEGER) AS rank, {SUMMARY} "
            f"FROM ({summary('RB')}) s WHERE intv5 > 0 ORDER BY intv5 DESC, partner_id LIMIT 10")


def credit_balance_partners() -> str:
    return f"SELECT {SUMMARY} FROM ({summary('RB')}) s WHERE balance < 0"


def month_end_aging_series() -> str:
    ends = [f"DATE '2025-{m:02d}-01' + INTERVAL 1 MONTH - INTERVAL 1 DAY" for m in range(1, 13)]
    dates = ", ".join(f"(CAST({e} AS DATE))" for e in ends)
    cases = []
    bounds = ["d < 0", "d BETWEEN 0 AND 30", "d > 30 AND d <= 60", "d > 60 AND d <= 90", "d > 90 AND d <= 120", "d > 120"]
    for i, b in enumerate(bounds):
        cases.append(f"CAST(SUM(CASE WHEN {b} THEN balance ELSE 0 END) AS DECIMAL(38,2)) AS intv{i}")
    return (f"WITH r AS ({detail('RB')}), dts(as_of_date) AS (VALUES {dates}), "
            f"x AS (SELECT dts.as_of_date, r.balance, dts.as_of_date - r.date AS d FROM r, dts) "
            f"SELECT as_of_date, CAST(COUNT(*) AS BIGINT) AS items, {', '.join(cases)}, "
            f"CAST(SUM(balance) AS DECIMAL(38,2)) AS balance FROM x GROUP BY as_of_date")


def width_comparison() -> str:
    parts = []
    for v in ("RB", "PB"):
        for w in (7, 15, 30, 45, 60, 90):
            parts.append(f"SELECT '{v}' AS variant, CAST({w} AS INTEGER) AS width, {_sums()} FROM ({detail(v, AS_OF, w)}) d")
    return " UNION ALL ".join(parts)


def weighted_days_outstanding() -> str:
    return (f"SELECT partner_id, partner_name, CAST(COUNT(*) AS BIGINT) AS items, "
            f"CAST(SUM(balance) AS DECIMAL(38,2)) AS balance, "
            f"CASE WHEN SUM(balance) = 0 THEN NULL ELSE CAST(SUM(days * balance) AS DOUBLE) / CAST(SUM(balance) AS DOUBLE) END "
            f"AS weighted_days FROM ({detail('RB')}) d WHERE days IS NOT NULL GROUP BY partner_id, partner_name")


def partner_statement(partner_id: int = 1) -> str:
    return (f"SELECT {DETAIL}, CAST(SUM(balance) OVER (ORDER BY date ASC NULLS FIRST "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance "
            f"FROM ({detail('RB')}) d WHERE partner_id = {partner_id}")


def report_to_ledger_control() -> str:
    return (f"WITH lines AS (SELECT DISTINCT * FROM account_move_line), "
            f"lr AS (SELECT l.company_id, SUM(l.amount_residual) AS v FROM lines l "
            f"JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id "
            f"WHERE a.internal_type = 'receivable' AND m.state = 'posted' GROUP BY 1), "
            f"i AS (SELECT i.company_id, i.residual, COALESCE(p.is_company, FALSE) AS shown FROM ({items('RB')}) i "
            f"LEFT JOIN res_partner p ON p.id = i.partner_id), "
            f"rp AS (SELECT company_id, SUM(CASE WHEN shown THEN residual ELSE 0 END) AS r, "
            f"SUM(CASE WHEN shown THEN 0 ELSE residual END) AS d FROM i GROUP BY 1), "
            f"c AS (SELECT company_id FROM lr UNION SELECT company_id FROM rp) "
            f"SELECT c.company_id, CAST(COALESCE(lr.v, 0) AS DECIMAL(38,2)) AS ledger_residual, "
            f"CAST(COALESCE(rp.r, 0) AS DECIMAL(38,2)) AS report_balance, "
            f"CAST(COALESCE(rp.d, 0) AS DECIMAL(38,2)) AS dropped_balance, "
            f"CAST(COALESCE(lr.v, 0) - COALESCE(rp.r, 0) - COALESCE(rp.d, 0) AS DECIMAL(38,2)) AS difference "
            f"FROM c LEFT JOIN lr ON lr.company_id = c.company_id LEFT JOIN rp ON rp.company_id = c.company_id")


def report_pack() -> str:
    reports = {
        "receivable_detailed": detail("RB"), "receivable_summary": summary("RB"),
        "receivable_with_tag_and_depot": detail("RF"), "receivable_summary_with_tag_and_depot": summary("RF"),
        "payable_detailed": detail("PB"), "payable_summary": summary("PB"),
        "payable_with_tag_and_depot": detail("PF"), "payable_summary_with_tag_and_depot": summary("PF"),
    }
    return " UNION ALL ".join(
        f"SELECT '{n}' AS report, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COALESCE(SUM(balance), 0) AS DECIMAL(38,2)) AS balance "
        f"FROM ({q}) r" for n, q in reports.items())


def aging_snapshot_table() -> str:
    parts = []
    for v in ("RB", "PB"):
        for m in range(1, 13):
            end = f"CAST(DATE '2025-{m:02d}-01' + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)"
            parts.append(f"SELECT {end} AS as_of_date, '{v}' AS variant, * FROM ({summary(v, '__DATE__', WIDTH)}) s"
                         .replace("DATE '__DATE__'", end))
    return " UNION ALL ".join(parts)


def streaming_aging_summaries() -> str:
    return " UNION ALL ".join(f"SELECT '{v}' AS variant, * FROM ({summary(v)}) s" for v in ("RB", "PB"))


def ledger_scan_profile() -> str:
    from ledgerage.sources.schemas import LEDGER_TABLES, TABLE_SCHEMAS

    parts = []
    for table in LEDGER_TABLES.values():
        schema = TABLE_SCHEMAS[table]
        cols = ", ".join(f.name for f in schema.fields)
        key = schema.fields[0].name
        parts.append(
            f"SELECT '{table}' AS table_name, CAST((SELECT COUNT(*) FROM {table}) AS BIGINT) AS rows, "
            f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT) AS distinct_rows, "
            f"CAST((SELECT COUNT(*) FROM {table} WHERE {key} IS NULL) AS BIGINT) AS null_keys, "
            f"CAST((SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
            f"HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys")
    return " UNION ALL ".join(parts)


def _keyed_detail(variant: str, by_company: bool = False, per_currency: bool = False) -> str:
    from ledgerage.plans.sql.keyed import items as keyed_items

    keys = ("i.company_id, " if by_company else "") + ("i.currency_filter, " if per_currency else "")
    d = "(CAST(DATE '2025-12-31' - i.item_date AS INTEGER))"
    cases = [f"{d} < 0", f"{d} BETWEEN 0 AND 30", f"{d} BETWEEN 31 AND 60", f"{d} BETWEEN 61 AND 90",
             f"{d} BETWEEN 91 AND 120", f"{d} > 120"]
    buckets = ", ".join(f"CAST(CASE WHEN {c} THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv{n}"
                        for n, c in enumerate(cases))
    return (f"SELECT {keys}i.partner_id, {NAME} AS partner_name, {d} AS days, i.item_date AS date, i.ref, "
            f"{buckets}, CAST(i.residual AS DECIMAL(38,2)) AS balance "
            f"FROM ({keyed_items(variant, by_company, per_currency)}) i JOIN res_partner p ON p.id = i.partner_id "
            f"WHERE p.is_company")


def multi_ledger_detail(variant: str) -> str:
    return f"SELECT company_id, {DETAIL} FROM ({_keyed_detail(variant, by_company=True)}) d"


def multi_ledger_summary(variant: str) -> str:
    return (f"SELECT company_id, partner_id, partner_name, {_sums()} FROM ({_keyed_detail(variant, by_company=True)}) d "
            f"GROUP BY company_id, partner_id, partner_name")


def multi_ledger_filtered_summaries() -> str:
    return " UNION ALL ".join(
        f"SELECT company_id, '{v}' AS variant, partner_id, partner_name, {_sums()} "
        f"FROM ({_keyed_detail(v, by_company=True)}) d GROUP BY company_id, partner_id, partner_name"
        for v in ("RF", "PF"))


def aging_by_currency() -> str:
    rows = " UNION ALL ".join(f"SELECT '{v}' AS variant, * FROM ({_keyed_detail(v, per_currency=True)}) d"
                              for v in ("RF", "PF"))
    grid = "SELECT v.variant, c.id AS currency_id FROM res_currency c, (VALUES ('RF'), ('PF')) v(variant)"
    return (f"WITH r AS ({rows}) SELECT g.variant, g.currency_id, CAST(COUNT(r.variant) AS BIGINT) AS items, "
            f"{_sums('r.')} FROM ({grid}) g LEFT JOIN r ON r.variant = g.variant AND r.currency_filter = g.currency_id "
            f"GROUP BY g.variant, g.currency_id")


def aging_by_company_currency() -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{v}' AS variant, * FROM ({_keyed_detail(v, by_company=True, per_currency=True)}) d"
        for v in ("RF", "PF"))
    return (f"SELECT company_id, variant, currency_filter AS currency_id, CAST(COUNT(*) AS BIGINT) AS items, "
            f"{_sums()} FROM ({rows}) r GROUP BY company_id, variant, currency_filter")


def approx_partners_per_bucket() -> str:
    buckets = ("intv0", "intv1", "intv2", "intv3", "intv4", "intv5")
    parts = " UNION ALL ".join(
        f"SELECT '{b}' AS bucket, CAST(COUNT(DISTINCT CASE WHEN {b} <> 0 THEN partner_id END) AS BIGINT) AS partners "
        f"FROM ({detail('RB')}) d" for b in buckets)
    return parts


def balance_concentration() -> str:
    pos = f"SELECT balance FROM ({summary('RB')}) s WHERE balance > 0"
    parts = []
    for k in (1, 5, 10):
        parts.append(
            f"SELECT CAST({k} AS INTEGER) AS k, CAST(COALESCE((SELECT SUM(balance) FROM (SELECT balance FROM p "
            f"ORDER BY balance DESC LIMIT {k})), 0) AS DECIMAL(38,2)) AS top_balance, "
            f"CAST(COALESCE((SELECT SUM(balance) FROM p), 0) AS DECIMAL(38,2)) AS total")
    body = " UNION ALL ".join(parts)
    return (f"WITH p AS ({pos}), t AS ({body}) SELECT k, top_balance, total, "
            f"CASE WHEN total = 0 THEN NULL ELSE CAST(top_balance AS DOUBLE) / CAST(total AS DOUBLE) END AS share FROM t")


def partner_hierarchy_closure() -> str:
    return ("WITH RECURSIVE walk(partner_id, node, depth) AS ("
            "SELECT id, id, 0 FROM res_partner "
            "UNION ALL SELECT w.partner_id, p.parent_id, w.depth + 1 FROM walk w JOIN res_partner p ON p.id = w.node "
            "WHERE p.parent_id IN (SELECT id FROM res_partner)) "
            "SELECT partner_id, arg_max(node, depth) AS top_partner_id, CAST(MAX(depth) AS INTEGER) AS depth "
            "FROM walk GROUP BY partner_id")


def commercial_entity_aging() -> str:
    return (f"WITH c AS ({partner_hierarchy_closure()}), a AS ({aged('RB')}) "
            f"SELECT c.top_partner_id, {NAME} AS partner_name, CAST(COUNT(*) AS BIGINT) AS items, {_sums('a.')} "
            f"FROM a JOIN c ON c.partner_id = a.partner_id JOIN res_partner p ON p.id = c.top_partner_id "
            f"WHERE p.is_company GROUP BY c.top_partner_id, p.name")


def reconcile_groups() -> str:
    return ("WITH RECURSIVE lines AS (SELECT DISTINCT * FROM account_move_line), "
            "e AS (SELECT debit_move_id AS a, credit_move_id AS b FROM account_partial_reconcile "
            "WHERE debit_move_id IN (SELECT id FROM lines) AND credit_move_id IN (SELECT id FROM lines)), "
            "edges AS (SELECT a, b FROM e UNION SELECT b, a FROM e), "
            "reach(node, lab) AS (SELECT a, a FROM edges UNION SELECT edges.b, reach.lab FROM reach "
            "JOIN edges ON edges.a = reach.node), "
            "comp AS (SELECT node, MIN(lab) AS grp FROM reach GROUP BY node), "
            "g AS (SELECT c.grp, COUNT(*) AS n, SUM(l.debit - l.credit) AS bal FROM comp c JOIN lines l ON l.id = c.node "
            "GROUP BY c.grp) "
            "SELECT c.node AS line_id, c.grp AS group_id, CAST(g.n AS BIGINT) AS group_lines, "
            "CAST(g.bal AS DECIMAL(38,2)) AS group_balance FROM comp c JOIN g ON g.grp = c.grp")


def settlement_delay_profile() -> str:
    return ("WITH lines AS (SELECT DISTINCT * FROM account_move_line), "
            "inv AS (SELECT l.id, l.company_id, l.amount_residual, COALESCE(l.date_maturity, l.date) AS due "
            "FROM lines l JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id "
            "WHERE a.internal_type = 'receivable' AND l.debit > 0 AND m.state = 'posted' AND m.move_type = 'out_invoice'), "
            "s AS (SELECT debit_move_id AS id, MAX(max_date) AS settled_on FROM account_partial_reconcile GROUP BY 1), "
            "h AS (SELECT inv.company_id, inv.due, CAST(s.settled_on - inv.due AS INTEGER) AS delay "
            "FROM inv JOIN s ON s.id = inv.id WHERE inv.amount_residual = 0) "
            "SELECT company_id, CAST(date_trunc('month', due) AS DATE) AS due_month, CAST(COUNT(*) AS BIGINT) AS invoices, "
            "CAST(COUNT(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_invoices, "
            "AVG(CASE WHEN delay > 30 THEN 1.0 ELSE 0.0 END) AS late_share, "
            "CAST(AVG(delay) AS DOUBLE) AS avg_delay_days, CAST(MAX(delay) AS INTEGER) AS max_delay_days "
            "FROM h GROUP BY 1, 2")


def _open_items(*variants: str) -> str:
    return _per_variant("SELECT '{v}' AS variant, * FROM ({items}) i", variants)


def _open_amounts(days: str) -> str:
    return load("open_amounts").replace("{days}", days)


def closing_date_aging() -> str:
    days = "SELECT unnest(['2021-12-31', '2022-12-31', '2023-12-31', '2024-12-31', '2025-12-31'])"
    return load("closing_date_aging").replace("{open_amounts}", _open_amounts(days)).replace("{name}", NAME)


def _from_month_ends(name: str) -> str:
    """A statement over customer documents at all month ends from January 2021 to December 2025."""
    days = "SELECT last_day(m) FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)"
    month_ends = load("customer_month_ends").replace("{open_amounts}", _open_amounts(days))
    return load(name).replace("{customer_month_ends}", month_ends)


def cash_forecast() -> str:
    days = ("SELECT DISTINCT last_day(m) + CAST(7 * k AS INTEGER) FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2025-10-01', INTERVAL 1 MONTH) r(m), "
            "range(0, 14) w(k) UNION SELECT DATE '2025-12-31'")
    return load("cash_forecast").replace("{open_amounts}", _open_amounts(days))


def statements() -> dict[str, str]:
    """Reference SQL per job name, at the jobs' default parameters."""
    return {
        "receivable_detailed": detail("RB"),
        "receivable_summary": summary("RB"),
        "receivable_with_tag_and_depot": detail("RF"),
        "receivable_summary_with_tag_and_depot": summary("RF"),
        "payable_detailed": detail("PB"),
        "payable_summary": summary("PB"),
        "payable_with_tag_and_depot": detail("PF"),
        "payable_summary_with_tag_and_depot": summary("PF"),
        "payment_lines": load("payment_lines"),
        "allocation_totals": load("allocation_totals"),
        "payment_netting": load("payment_netting"),
        "unapplied_payments": unapplied_payments(),
        "open_documents": open_documents(),
        "item_ages_and_buckets": item_ages_and_buckets(),
        "company_partner_labels": load("company_partner_labels"),
        "partners_with_any_tag": load("partners_with_any_tag"),
        "home_currency_test": load("home_currency_test"),
        "aging_bucket_totals": aging_bucket_totals(),
        "aging_by_depot": aging_by_depot(),
        "aging_by_tag": aging_by_tag(),
        "aging_by_account": aging_by_account(),
        "receivable_variant_differences": variant_differences("RB", "RF"),
        "payable_variant_differences": variant_differences("PB", "PF"),
        "items_dropped_by_partner": items_dropped_by_partner(),
        "partner_net_position": partner_net_position(),
        "top_overdue_partners": top_overdue_partners(),
        "credit_balance_partners": credit_balance_partners(),
        "month_end_aging_series": month_end_aging_series(),
        "width_comparison": width_comparison(),
        "weighted_days_outstanding": weighted_days_outstanding(),
        "partner_statement": partner_statement(),
        "report_to_ledger_control": report_to_ledger_control(),
        "ledger_scan_profile": ledger_scan_profile(),
        "repeated_move_lines": load("repeated_move_lines"),
        "residual_mismatches": load("residual_mismatches"),
        "orphan_allocations": load("orphan_allocations"),
        "unbalanced_entries": load("unbalanced_entries"),
        "allocation_currency_mismatches": load("allocation_currency_mismatches"),
        "overapplied_lines": load("overapplied_lines"),
        "open_lines_without_partner": load("open_lines_without_partner"),
        "back_dated_postings": load("back_dated_postings"),
        "heavy_hitter_partners": load("heavy_hitter_partners"),
        "clean_move_lines": load("clean_move_lines"),
        "incremental_line_merge": load("clean_move_lines"),
        "aging_report_pack": report_pack(),
        "aging_snapshot_table": aging_snapshot_table(),
        "streaming_daily_posting_totals": load("streaming_daily_posting_totals"),
        "streaming_allocation_totals": load("allocation_totals"),
        "streaming_aging_summaries": streaming_aging_summaries(),
        "multi_ledger_receivable_detailed": multi_ledger_detail("RB"),
        "multi_ledger_payable_detailed": multi_ledger_detail("PB"),
        "multi_ledger_receivable_summary": multi_ledger_summary("RB"),
        "multi_ledger_payable_summary": multi_ledger_summary("PB"),
        "multi_ledger_filtered_summaries": multi_ledger_filtered_summaries(),
        "aging_by_currency": aging_by_currency(),
        "aging_by_company_currency": aging_by_company_currency(),
        "approx_partners_per_bucket": approx_partners_per_bucket(),
        "balance_concentration": balance_concentration(),
        "partner_hierarchy_closure": partner_hierarchy_closure(),
        "commercial_entity_aging": commercial_entity_aging(),
        "reconcile_groups": reconcile_groups(),
        "settlement_delay_profile": settlement_delay_profile(),
        "payment_application_proposal": load("payment_application_proposal").replace("{items}", _open_items("RF", "PF")),
        "closing_date_aging": closing_date_aging(),
        "credit_limit_breaches": load("credit_limit_breaches"),
        "ledger_intake": load("ledger_intake"),
        "instalment_aging": load("instalment_aging").replace("{items}", _open_items("RB", "PB")).replace("{name}", NAME),
        "bucket_roll_rates": _from_month_ends("bucket_roll_rates"),
        "bad_debt_allowance": _from_month_ends("bad_debt_allowance"),
        "cash_forecast": cash_forecast(),
        "late_payment_interest": load("late_payment_interest"),
        "closing_balance_restatements": load("closing_balance_restatements"),
        "ledger_archive": load("ledger_archive").replace("{items}", _open_items("RB", "RF", "PB", "PF")),
        "days_sales_outstanding": load("days_sales_outstanding"),
        "aging_by_salesperson": load("aging_by_salesperson").replace("{detail_rows}", detail_rows("RB")).replace("{sums}", _sums("i.")),
    }
