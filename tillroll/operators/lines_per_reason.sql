-- Raw lines per first failed rule, and lines kept.
SELECT r.reason, CAST(COUNT(l.reason) AS BIGINT) AS lines
FROM (VALUES ('no_customer'), ('cancelled'), ('bad_quantity'), ('bad_price'), ('kept')) AS r(reason)
LEFT JOIN line_reasons AS l ON l.reason = r.reason
GROUP BY r.reason
