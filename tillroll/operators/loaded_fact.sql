-- The fact table after a full load: every fact row.
SELECT * FROM fact_rows
