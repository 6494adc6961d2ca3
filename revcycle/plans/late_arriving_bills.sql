-- Reference SQL (DuckDB): bills first loaded after the initial load.
WITH k AS (
  SELECT CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS k, _loaded_at
  FROM claims_and_billing
), initial AS (
  SELECT _loaded_at AS initial_loaded_at FROM (SELECT _loaded_at, count(*) AS n FROM claims_and_billing GROUP BY 1)
  ORDER BY n DESC, _loaded_at ASC LIMIT 1
), first AS (SELECT k, min(_loaded_at) AS first_loaded_at FROM k WHERE k IS NOT NULL GROUP BY 1)
SELECT trim(f.k, ' ') AS billing_id, f.first_loaded_at, s.claim_billing_date,
       CAST(CAST(f.first_loaded_at AS DATE) - s.claim_billing_date AS INTEGER) AS delay_days
FROM first f CROSS JOIN initial i
LEFT JOIN (
  -- the staging row of each raw key: same rule as stg_claims_billing
  SELECT k, claim_billing_date FROM (
    SELECT CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS k,
           CASE WHEN regexp_full_match(trim(claim_billing_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                     AND trim(claim_billing_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')
                THEN CAST(try_strptime(trim(claim_billing_date, ' '), '%d-%m-%Y') AS DATE) END AS claim_billing_date,
           row_number() OVER (PARTITION BY CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END
             ORDER BY _loaded_at DESC, _source_file DESC NULLS LAST,
               CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END DESC NULLS LAST,
               CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END DESC NULLS LAST,
               CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END DESC NULLS LAST,
               CASE WHEN trim(insurance_provider, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE insurance_provider END DESC NULLS LAST,
               CASE WHEN trim(payment_method, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE payment_method END DESC NULLS LAST,
               CASE WHEN trim(claim_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_id END DESC NULLS LAST,
               CASE WHEN trim(claim_billing_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_billing_date END DESC NULLS LAST,
               CASE WHEN trim(billed_amount, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billed_amount END DESC NULLS LAST,
               CASE WHEN trim(paid_amount, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE paid_amount END DESC NULLS LAST,
               CASE WHEN trim(claim_status, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_status END DESC NULLS LAST,
               CASE WHEN trim(denial_reason, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_reason END DESC NULLS LAST) AS rn
    FROM claims_and_billing
  ) WHERE rn = 1 AND k IS NOT NULL
) s ON s.k = f.k
WHERE f.first_loaded_at > i.initial_loaded_at
