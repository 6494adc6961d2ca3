-- Reference SQL (DuckDB): rows and distinct raw keys per load hour and file.
SELECT date_trunc('hour', _loaded_at) AS window_start, date_trunc('hour', _loaded_at) + INTERVAL 1 HOUR AS window_end,
       _source_file, count(*) AS rows,
       count(DISTINCT CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END) AS keys
FROM claims_and_billing GROUP BY 1, 2, 3
