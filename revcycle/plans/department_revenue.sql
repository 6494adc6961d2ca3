-- needs: stg_encounters, stg_claims_billing
-- Reference SQL (DuckDB): encounters, paired bills and money per department.
WITH e AS (SELECT department, count(*) AS encounters FROM stg_encounters GROUP BY 1),
     b AS (
  SELECT e.department, count(*) AS bills, sum(c.billed_amount) AS billed, sum(c.paid_amount) AS paid,
         count(*) FILTER (WHERE c.claim_status = 'DENIED') AS denied_bills
  FROM stg_claims_billing c JOIN stg_encounters e ON c.encounter_id = e.encounter_id GROUP BY 1)
SELECT e.department, e.encounters, CAST(coalesce(b.bills, 0) AS BIGINT) AS bills,
       CAST(coalesce(b.billed, 0) AS DECIMAL(28,2)) AS billed, CAST(coalesce(b.paid, 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(b.denied_bills, 0) AS BIGINT) AS denied_bills
FROM e LEFT JOIN b ON e.department IS NOT DISTINCT FROM b.department
