-- needs: stg_patients, stg_providers, stg_encounters, stg_diagnoses, stg_procedures, stg_claims_billing, stg_denials, claim_payment_summary, claim_denial_summary, claim_cycle_times, claim_financials, claim_journey, ar_ageing, provider_performance, payer_performance
-- Reference SQL (DuckDB): row counts of the fifteen stored models.
SELECT 'stg_patients' AS model, count(*) AS row_count FROM stg_patients
UNION ALL SELECT 'stg_providers' AS model, count(*) AS row_count FROM stg_providers
UNION ALL SELECT 'stg_encounters' AS model, count(*) AS row_count FROM stg_encounters
UNION ALL SELECT 'stg_diagnoses' AS model, count(*) AS row_count FROM stg_diagnoses
UNION ALL SELECT 'stg_procedures' AS model, count(*) AS row_count FROM stg_procedures
UNION ALL SELECT 'stg_claims_billing' AS model, count(*) AS row_count FROM stg_claims_billing
UNION ALL SELECT 'stg_denials' AS model, count(*) AS row_count FROM stg_denials
UNION ALL SELECT 'claim_payment_summary' AS model, count(*) AS row_count FROM claim_payment_summary
UNION ALL SELECT 'claim_denial_summary' AS model, count(*) AS row_count FROM claim_denial_summary
UNION ALL SELECT 'claim_cycle_times' AS model, count(*) AS row_count FROM claim_cycle_times
UNION ALL SELECT 'claim_financials' AS model, count(*) AS row_count FROM claim_financials
UNION ALL SELECT 'claim_journey' AS model, count(*) AS row_count FROM claim_journey
UNION ALL SELECT 'ar_ageing' AS model, count(*) AS row_count FROM ar_ageing
UNION ALL SELECT 'provider_performance' AS model, count(*) AS row_count FROM provider_performance
UNION ALL SELECT 'payer_performance' AS model, count(*) AS row_count FROM payer_performance
