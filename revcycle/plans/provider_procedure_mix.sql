-- needs: stg_procedures
-- Reference SQL (DuckDB): volume, cost and share per performing provider and code.
WITH g AS (
  SELECT provider_id, procedure_code, count(*) AS procedures, CAST(coalesce(sum(procedure_cost), 0) AS DECIMAL(28,2)) AS total_cost
  FROM stg_procedures GROUP BY 1, 2
), t AS (SELECT *, sum(procedures) OVER (PARTITION BY provider_id) AS total FROM g)
SELECT provider_id, procedure_code, procedures, total_cost,
       CAST(CAST((2 * procedures * 10000 + total) // (2 * total) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) AS share
FROM t
