-- Reference SQL (DuckDB) for stg_claims_billing: newest version of each raw billing_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS billing_id,
    CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS encounter_id,
    CASE WHEN trim(insurance_provider, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE insurance_provider END AS insurance_provider,
    CASE WHEN trim(payment_method, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE payment_method END AS payment_method,
    CASE WHEN trim(claim_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_id END AS claim_id,
    CASE WHEN trim(claim_billing_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_billing_date END AS claim_billing_date,
    CASE WHEN trim(billed_amount, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billed_amount END AS billed_amount,
    CASE WHEN trim(paid_amount, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE paid_amount END AS paid_amount,
    CASE WHEN trim(claim_status, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_status END AS claim_status,
    CASE WHEN trim(denial_reason, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_reason END AS denial_reason,
    _source_file, _loaded_at
  FROM claims_and_billing
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY billing_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, billing_id DESC NULLS LAST, patient_id DESC NULLS LAST, encounter_id DESC NULLS LAST, insurance_provider DESC NULLS LAST, payment_method DESC NULLS LAST, claim_id DESC NULLS LAST, claim_billing_date DESC NULLS LAST, billed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, claim_status DESC NULLS LAST, denial_reason DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(billing_id, ' ') AS billing_id,
    trim(patient_id, ' ') AS patient_id,
    trim(encounter_id, ' ') AS encounter_id,
    upper(trim(insurance_provider, ' ')) AS payer_name,
    upper(trim(payment_method, ' ')) AS payment_method,
    trim(claim_id, ' ') AS claim_id,
    CASE WHEN regexp_full_match(trim(claim_billing_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(claim_billing_date, ' '), '%d-%m-%Y') AS DATE) END AS claim_billing_date,
    CASE WHEN regexp_full_match(trim(billed_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(billed_amount, ' ') AS DECIMAL(18,2)) END AS billed_amount,
    CASE WHEN regexp_full_match(trim(paid_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(paid_amount, ' ') AS DECIMAL(18,2)) END AS paid_amount,
    upper(trim(claim_status, ' ')) AS claim_status,
    trim(denial_reason, ' ') AS denial_reason,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
