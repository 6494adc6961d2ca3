-- needs: stg_encounters, stg_claims_billing
-- Reference SQL (DuckDB): payer share of billed money within each department (exact on cents).
WITH g AS (
  SELECT e.department, c.payer_name, count(*) AS bills, coalesce(sum(c.billed_amount), 0) AS billed
  FROM stg_claims_billing c JOIN stg_encounters e ON c.encounter_id = e.encounter_id GROUP BY 1, 2
), t AS (SELECT *, sum(billed) OVER (PARTITION BY department) AS dept FROM g),
   i AS (SELECT *, CAST(billed * 100 AS HUGEINT) AS n, CAST(dept * 100 AS HUGEINT) AS d FROM t)
SELECT department, payer_name, bills, CAST(billed AS DECIMAL(28,2)) AS billed,
       CASE WHEN d = 0 THEN NULL ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS share
FROM i
