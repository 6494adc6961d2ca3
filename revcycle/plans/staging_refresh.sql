-- needs: stg_patients, stg_providers, stg_encounters, stg_diagnoses, stg_procedures, stg_claims_billing, stg_denials
-- Reference SQL (DuckDB): row counts of the seven stored staging tables.
SELECT 'stg_patients' AS model, count(*) AS row_count FROM stg_patients
UNION ALL SELECT 'stg_providers' AS model, count(*) AS row_count FROM stg_providers
UNION ALL SELECT 'stg_encounters' AS model, count(*) AS row_count FROM stg_encounters
UNION ALL SELECT 'stg_diagnoses' AS model, count(*) AS row_count FROM stg_diagnoses
UNION ALL SELECT 'stg_procedures' AS model, count(*) AS row_count FROM stg_procedures
UNION ALL SELECT 'stg_claims_billing' AS model, count(*) AS row_count FROM stg_claims_billing
UNION ALL SELECT 'stg_denials' AS model, count(*) AS row_count FROM stg_denials
