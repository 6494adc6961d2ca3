-- needs: stg_denials
-- Reference SQL (DuckDB): denials per reason code and Monday-start week.
SELECT denial_reason_code, CAST(date_trunc('week', denial_date) AS DATE) AS week_start, count(*) AS denials,
       CAST(coalesce(sum(denied_amount), 0) AS DECIMAL(28,2)) AS denied_total
FROM stg_denials WHERE denial_date IS NOT NULL GROUP BY 1, 2
