-- needs: stg_patients, stg_encounters, stg_claims_billing, stg_denials, claim_payment_summary, ar_ageing
-- Reference SQL (DuckDB): values outside each column's accepted list.
SELECT 'stg_patients' AS model, 'gender' AS column_name, gender AS value, count(*) AS occurrences FROM stg_patients WHERE gender NOT IN ('MALE', 'FEMALE') GROUP BY 3
UNION ALL SELECT 'stg_encounters', 'encounter_status', encounter_status, count(*) FROM stg_encounters WHERE encounter_status NOT IN ('COMPLETED') GROUP BY 3
UNION ALL SELECT 'stg_claims_billing', 'claim_status', claim_status, count(*) FROM stg_claims_billing WHERE claim_status NOT IN ('PAID', 'DENIED') GROUP BY 3
UNION ALL SELECT 'stg_denials', 'appeal_status', appeal_status, count(*) FROM stg_denials WHERE appeal_status NOT IN ('APPROVED', 'DENIED', 'PENDING') GROUP BY 3
UNION ALL SELECT 'claim_payment_summary', 'payment_bucket', payment_bucket, count(*) FROM claim_payment_summary WHERE payment_bucket NOT IN ('unpaid', 'fully_paid', 'partially_paid') GROUP BY 3
UNION ALL SELECT 'ar_ageing', 'ageing_bucket', ageing_bucket, count(*) FROM ar_ageing WHERE ageing_bucket NOT IN ('0-30', '31-60', '61-90', '90+') GROUP BY 3
