-- needs: claim_journey
-- Reference SQL (DuckDB): encounters, bills and billed money per primary diagnosis code (exact on cents).
WITH g AS (
  SELECT primary_diagnosis_code, count(DISTINCT encounter_id) AS encounters, count(claim_id) AS bills,
         coalesce(sum(billed_amount), 0) AS billed
  FROM claim_journey GROUP BY 1
), i AS (SELECT *, CAST(billed * 100 AS HUGEINT) AS n FROM g)
SELECT primary_diagnosis_code, encounters, bills, CAST(billed AS DECIMAL(28,2)) AS billed,
       CASE WHEN encounters = 0 THEN NULL ELSE CAST(CAST(sign(n) * ((2 * abs(n) + encounters) // (2 * encounters)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) END AS avg_billed_per_encounter
FROM i
