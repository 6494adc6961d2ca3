-- needs: stg_encounters, stg_diagnoses, claim_payment_summary
-- Reference SQL (DuckDB): bills and money of chronic and other patients.
WITH chronic AS (
  SELECT DISTINCT e.patient_id FROM stg_encounters e JOIN stg_diagnoses d ON e.encounter_id = d.encounter_id
  WHERE d.is_chronic AND e.patient_id IS NOT NULL
), b AS (
  SELECT p.*, p.patient_id IN (SELECT patient_id FROM chronic) AS is_chronic_patient
  FROM claim_payment_summary p WHERE p.patient_id IS NOT NULL
), flags AS (SELECT * FROM (VALUES (true), (false)) t(is_chronic_patient)),
g AS (
  SELECT is_chronic_patient, count(DISTINCT patient_id) AS patients, count(*) AS bills,
         sum(billed_amount) AS billed, sum(paid_amount) AS paid, sum(outstanding_amount) AS outstanding
  FROM b GROUP BY 1
)
SELECT f.is_chronic_patient, CAST(coalesce(g.patients, 0) AS BIGINT) AS patients, CAST(coalesce(g.bills, 0) AS BIGINT) AS bills,
       CAST(coalesce(g.billed, 0) AS DECIMAL(28,2)) AS billed, CAST(coalesce(g.paid, 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(g.outstanding, 0) AS DECIMAL(29,2)) AS outstanding
FROM flags f LEFT JOIN g ON f.is_chronic_patient = g.is_chronic_patient
