-- needs: stg_encounters, stg_procedures, stg_claims_billing
-- Reference SQL (DuckDB): completed encounters that no bill refers to.
WITH p AS (SELECT encounter_id, count(*) AS n, sum(procedure_cost) AS cost FROM stg_procedures GROUP BY 1)
SELECT e.encounter_id, e.patient_id, e.provider_id, e.visit_date, e.department,
       CAST(coalesce(p.n, 0) AS BIGINT) AS procedure_count, CAST(coalesce(p.cost, 0) AS DECIMAL(28,2)) AS procedure_cost
FROM stg_encounters e LEFT JOIN p ON e.encounter_id = p.encounter_id
WHERE e.encounter_status = 'COMPLETED' AND e.encounter_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_claims_billing c WHERE c.encounter_id = e.encounter_id)
