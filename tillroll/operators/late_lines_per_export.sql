-- Per export, lines dated before its period, their distinct invoices and the largest lateness.
SELECT l.export_id,
       CAST(COUNT(*) AS BIGINT) AS late_lines,
       CAST(COUNT(DISTINCT l.invoice) AS BIGINT) AS late_invoices,
       CAST(MAX(date_diff('day', CAST(try_strptime(l.invoicedate, '%Y-%m-%d %H:%M:%S') AS DATE), e.covers_from)) AS INTEGER)
           AS max_days_late
FROM invoice_lines AS l
JOIN line_exports AS e USING (export_id)
WHERE CAST(try_strptime(l.invoicedate, '%Y-%m-%d %H:%M:%S') AS DATE) < e.covers_from
GROUP BY l.export_id
