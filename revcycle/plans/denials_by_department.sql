-- needs: stg_denials, stg_claims_billing, stg_encounters
-- Reference SQL (DuckDB): denials per department of the claim's encounters and reason code.
WITH depts AS (
  SELECT DISTINCT c.claim_id, e.department FROM stg_claims_billing c JOIN stg_encounters e ON c.encounter_id = e.encounter_id
  WHERE c.claim_id IS NOT NULL AND e.department IS NOT NULL
)
SELECT p.department, d.denial_reason_code, count(*) AS denials,
       CAST(coalesce(sum(d.denied_amount), 0) AS DECIMAL(28,2)) AS denied_total
FROM stg_denials d LEFT JOIN depts p ON d.claim_id = p.claim_id
GROUP BY 1, 2
