-- needs: key_duplicates, null_required_values, unexpected_values, orphan_references, stg_procedures, stg_patients, stg_encounters, stg_claims_billing, stg_denials, claim_payment_summary, ar_ageing
-- Reference SQL (DuckDB): the 48 declared checks, graded.
WITH keys AS (
  SELECT * FROM (VALUES ('stg_patients', 'patient_id'), ('stg_providers', 'provider_id'), ('stg_encounters', 'encounter_id'),
    ('stg_diagnoses', 'diagnosis_id'), ('stg_procedures', 'procedure_id'), ('stg_claims_billing', 'billing_id'),
    ('stg_denials', 'denial_id'), ('claim_payment_summary', 'claim_id'), ('claim_denial_summary', 'claim_id'),
    ('claim_cycle_times', 'claim_id'), ('claim_financials', 'claim_id'), ('claim_journey', 'encounter_id'),
    ('ar_ageing', 'claim_id'), ('provider_performance', 'provider_id'), ('payer_performance', 'payer_name')) t(model, column_name)
), accepted AS (
  SELECT * FROM (VALUES ('stg_patients', 'gender', 'warn'), ('stg_encounters', 'encounter_status', 'warn'),
    ('stg_claims_billing', 'claim_status', 'error'), ('stg_denials', 'appeal_status', 'warn'),
    ('claim_payment_summary', 'payment_bucket', 'error'), ('ar_ageing', 'ageing_bucket', 'error')) t(model, column_name, severity)
), relations AS (
  SELECT * FROM (VALUES ('stg_encounters', 'patient_id'), ('stg_encounters', 'provider_id'), ('stg_diagnoses', 'encounter_id'),
    ('stg_procedures', 'encounter_id'), ('stg_claims_billing', 'patient_id')) t(model, column_name)
), results AS (
  SELECT k.model, k.column_name, 'unique' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM key_duplicates d WHERE d.model = k.model) AS failures FROM keys k
  UNION ALL SELECT n.model, n.column_name, 'not_null', 'error', n.null_rows FROM null_required_values n
  UNION ALL SELECT a.model, a.column_name, 'accepted_values', a.severity,
         (SELECT count(*) FROM unexpected_values u WHERE u.model = a.model AND u.column_name = a.column_name) FROM accepted a
  UNION ALL SELECT r.model, r.column_name, 'relationships', 'error',
         (SELECT coalesce(sum(child_rows), 0) FROM orphan_references o WHERE o.child_model = r.model AND o.column_name = r.column_name) FROM relations r
  UNION ALL SELECT 'stg_procedures', 'procedure_cost', 'accepted_range', 'warn',
         (SELECT count(*) FROM stg_procedures WHERE procedure_cost < 0)
)
SELECT model, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results
