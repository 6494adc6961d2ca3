-- needs: stg_patients, stg_providers, stg_encounters, stg_diagnoses, stg_procedures, stg_claims_billing, stg_denials, claim_payment_summary, claim_denial_summary, claim_cycle_times, claim_financials, claim_journey, ar_ageing, provider_performance, payer_performance
-- Reference SQL (DuckDB): NULL counts of the 21 declared not-null columns.
SELECT 'stg_patients' AS model, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_rows FROM stg_patients
UNION ALL SELECT 'stg_providers', 'provider_id', count(*) FILTER (WHERE provider_id IS NULL) FROM stg_providers
UNION ALL SELECT 'stg_encounters', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM stg_encounters
UNION ALL SELECT 'stg_diagnoses', 'diagnosis_id', count(*) FILTER (WHERE diagnosis_id IS NULL) FROM stg_diagnoses
UNION ALL SELECT 'stg_procedures', 'procedure_id', count(*) FILTER (WHERE procedure_id IS NULL) FROM stg_procedures
UNION ALL SELECT 'stg_claims_billing', 'billing_id', count(*) FILTER (WHERE billing_id IS NULL) FROM stg_claims_billing
UNION ALL SELECT 'stg_denials', 'denial_id', count(*) FILTER (WHERE denial_id IS NULL) FROM stg_denials
UNION ALL SELECT 'claim_payment_summary', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claim_payment_summary
UNION ALL SELECT 'claim_denial_summary', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claim_denial_summary
UNION ALL SELECT 'claim_cycle_times', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claim_cycle_times
UNION ALL SELECT 'claim_financials', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claim_financials
UNION ALL SELECT 'claim_journey', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM claim_journey
UNION ALL SELECT 'ar_ageing', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM ar_ageing
UNION ALL SELECT 'provider_performance', 'provider_id', count(*) FILTER (WHERE provider_id IS NULL) FROM provider_performance
UNION ALL SELECT 'payer_performance', 'payer_name', count(*) FILTER (WHERE payer_name IS NULL) FROM payer_performance
UNION ALL SELECT 'stg_encounters', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM stg_encounters
UNION ALL SELECT 'stg_encounters', 'provider_id', count(*) FILTER (WHERE provider_id IS NULL) FROM stg_encounters
UNION ALL SELECT 'stg_diagnoses', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM stg_diagnoses
UNION ALL SELECT 'stg_procedures', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM stg_procedures
UNION ALL SELECT 'stg_claims_billing', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM stg_claims_billing
UNION ALL SELECT 'stg_denials', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM stg_denials
