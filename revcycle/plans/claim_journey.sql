-- needs: stg_encounters, primary_diagnosis, stg_procedures, stg_claims_billing
-- Reference SQL (DuckDB): encounter, primary diagnosis, procedure totals and bills.
WITH proc AS (
  SELECT encounter_id, count(*) AS procedure_count, sum(procedure_cost) AS total_procedure_cost
  FROM stg_procedures GROUP BY encounter_id
)
SELECT e.encounter_id, e.patient_id, e.provider_id, e.visit_date, e.visit_type, e.department,
       e.reason_for_visit, e.admission_type, e.discharge_date, e.length_of_stay_days,
       e.encounter_status, e.is_readmitted,
       coalesce(pd.diagnosis_code, e.primary_diagnosis_code) AS primary_diagnosis_code,
       pd.diagnosis_description AS primary_diagnosis_description,
       CAST(coalesce(p.procedure_count, 0) AS BIGINT) AS procedure_count,
       CAST(coalesce(p.total_procedure_cost, 0) AS DECIMAL(28,2)) AS total_procedure_cost,
       c.claim_id, c.claim_status, c.billed_amount, c.paid_amount
FROM stg_encounters e
LEFT JOIN primary_diagnosis pd ON e.encounter_id = pd.encounter_id
LEFT JOIN proc p ON e.encounter_id = p.encounter_id
LEFT JOIN stg_claims_billing c ON e.encounter_id = c.encounter_id
