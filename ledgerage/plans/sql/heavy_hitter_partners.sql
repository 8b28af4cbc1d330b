-- Partners with at least one percent of all distinct lines, with exact counts.
WITH lines AS (SELECT DISTINCT id, partner_id FROM account_move_line)
SELECT partner_id, CAST(COUNT(*) AS BIGINT) AS lines_estimate
FROM lines WHERE partner_id IS NOT NULL GROUP BY partner_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM lines)
