-- Groups of entries tied by allocations, and whether all of a group is old and settled.
WITH RECURSIVE lines AS (SELECT DISTINCT id, move_id, date FROM account_move_line),
items AS (SELECT DISTINCT l.move_id FROM ({items}) i JOIN lines l ON l.id = i.line_id),
entries AS (SELECT id FROM account_move UNION SELECT move_id FROM lines),
ties AS (
    SELECT d.move_id AS a, c.move_id AS b FROM account_partial_reconcile r JOIN lines d ON d.id = r.debit_move_id JOIN lines c ON c.id = r.credit_move_id
),
edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reach(node, lab) AS (SELECT id, id FROM entries UNION SELECT e.b, r.lab FROM reach r JOIN edges e ON e.a = r.node),
groups AS (SELECT node, MIN(lab) AS group_id FROM reach GROUP BY node),
live AS (
    SELECT id FROM account_move WHERE date > DATE '2023-12-31' UNION SELECT move_id FROM lines WHERE date > DATE '2023-12-31'
    UNION SELECT move_id FROM items
)
SELECT node AS entry_id, group_id, group_id NOT IN (SELECT g.group_id FROM groups g JOIN live ON live.id = g.node) AS archived FROM groups
