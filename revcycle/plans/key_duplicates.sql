-- needs: stg_patients, stg_providers, stg_encounters, stg_diagnoses, stg_procedures, stg_claims_billing, stg_denials, claim_payment_summary, claim_denial_summary, claim_cycle_times, claim_financials, claim_journey, ar_ageing, provider_performance, payer_performance
-- Reference SQL (DuckDB): key values on two or more rows of any model.
SELECT model, column_name, key_value, occurrences FROM (
  SELECT 'stg_patients' AS model, 'patient_id' AS column_name, patient_id AS key_value, count(*) AS occurrences FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stg_providers', 'provider_id', provider_id, count(*) FROM stg_providers WHERE provider_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stg_encounters', 'encounter_id', encounter_id, count(*) FROM stg_encounters WHERE encounter_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stg_diagnoses', 'diagnosis_id', diagnosis_id, count(*) FROM stg_diagnoses WHERE diagnosis_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stg_procedures', 'procedure_id', procedure_id, count(*) FROM stg_procedures WHERE procedure_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stg_claims_billing', 'billing_id', billing_id, count(*) FROM stg_claims_billing WHERE billing_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stg_denials', 'denial_id', denial_id, count(*) FROM stg_denials WHERE denial_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'claim_payment_summary', 'claim_id', claim_id, count(*) FROM claim_payment_summary WHERE claim_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'claim_denial_summary', 'claim_id', claim_id, count(*) FROM claim_denial_summary WHERE claim_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'claim_cycle_times', 'claim_id', claim_id, count(*) FROM claim_cycle_times WHERE claim_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'claim_financials', 'claim_id', claim_id, count(*) FROM claim_financials WHERE claim_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'claim_journey', 'encounter_id', encounter_id, count(*) FROM claim_journey WHERE encounter_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'ar_ageing', 'claim_id', claim_id, count(*) FROM ar_ageing WHERE claim_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'provider_performance', 'provider_id', provider_id, count(*) FROM provider_performance WHERE provider_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'payer_performance', 'payer_name', payer_name, count(*) FROM payer_performance WHERE payer_name IS NOT NULL GROUP BY 3
) WHERE occurrences > 1
