-- needs: stg_denials
-- Reference SQL (DuckDB): days from denial to appeal resolution per reason code.
WITH r AS (
  SELECT denial_reason_code, CAST(appeal_resolution_date - denial_date AS BIGINT) AS days
  FROM stg_denials WHERE denial_date IS NOT NULL AND appeal_resolution_date IS NOT NULL
), g AS (SELECT denial_reason_code, count(*) AS n, sum(days) AS s, min(days) AS lo, max(days) AS hi FROM r GROUP BY 1)
SELECT denial_reason_code, n AS resolved,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS avg_days,
       CAST(lo AS INTEGER) AS min_days, CAST(hi AS INTEGER) AS max_days
FROM g
