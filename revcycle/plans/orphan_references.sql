-- needs: stg_patients, stg_providers, stg_encounters, stg_diagnoses, stg_procedures, stg_claims_billing
-- Reference SQL (DuckDB): child values with no equal parent value.
SELECT 'stg_encounters' AS child_model, 'patient_id' AS column_name, 'stg_patients' AS parent_model, patient_id AS value, count(*) AS child_rows
  FROM stg_encounters c WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_patients p WHERE p.patient_id = c.patient_id) GROUP BY 4
UNION ALL SELECT 'stg_encounters', 'provider_id', 'stg_providers', provider_id, count(*)
  FROM stg_encounters c WHERE provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_providers p WHERE p.provider_id = c.provider_id) GROUP BY 4
UNION ALL SELECT 'stg_diagnoses', 'encounter_id', 'stg_encounters', encounter_id, count(*)
  FROM stg_diagnoses c WHERE encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_encounters p WHERE p.encounter_id = c.encounter_id) GROUP BY 4
UNION ALL SELECT 'stg_procedures', 'encounter_id', 'stg_encounters', encounter_id, count(*)
  FROM stg_procedures c WHERE encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_encounters p WHERE p.encounter_id = c.encounter_id) GROUP BY 4
UNION ALL SELECT 'stg_claims_billing', 'patient_id', 'stg_patients', patient_id, count(*)
  FROM stg_claims_billing c WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_patients p WHERE p.patient_id = c.patient_id) GROUP BY 4
