-- Reference SQL (DuckDB): the state of all bills after each load, built anew from the rows loaded until then.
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
), loads AS (
  SELECT _loaded_at AS t, row_number() OVER (ORDER BY _loaded_at) AS n FROM (SELECT DISTINCT _loaded_at FROM nulled)
), states AS (
  SELECT n, billing_id, upper(trim(insurance_provider, ' ')) AS payer_name,
         coalesce(CASE WHEN regexp_full_match(trim(billed_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(billed_amount, ' ') AS DECIMAL(18,2)) END, 0)
         - coalesce(CASE WHEN regexp_full_match(trim(paid_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(paid_amount, ' ') AS DECIMAL(18,2)) END, 0) AS open_amount
  FROM loads JOIN nulled ON _loaded_at <= t
  QUALIFY row_number() OVER (PARTITION BY n, billing_id ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, billing_id DESC NULLS LAST, patient_id DESC NULLS LAST, encounter_id DESC NULLS LAST, insurance_provider DESC NULLS LAST, payment_method DESC NULLS LAST, claim_id DESC NULLS LAST, claim_billing_date DESC NULLS LAST, billed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, claim_status DESC NULLS LAST, denial_reason DESC NULLS LAST) = 1
), sides AS (
  SELECT s.n, s.payer_name, 0 AS opening, s.open_amount AS closing, b.n IS NULL AS is_new
  FROM states s LEFT JOIN states b ON b.n = s.n - 1 AND b.billing_id IS NOT DISTINCT FROM s.billing_id
  UNION ALL
  SELECT n + 1, payer_name, open_amount, 0, false FROM states
), sums AS (
  SELECT n, payer_name, sum(opening) AS opening, count(*) FILTER (WHERE is_new) AS new_bills,
         coalesce(sum(closing) FILTER (WHERE is_new), 0) AS new_outstanding, sum(closing) AS closing
  FROM sides GROUP BY 1, 2
)
SELECT t AS loaded_at, payer_name, CAST(opening AS DECIMAL(29,2)) AS opening, new_bills,
       CAST(new_outstanding AS DECIMAL(29,2)) AS new_outstanding,
       CAST(closing - opening - new_outstanding AS DECIMAL(29,2)) AS restated, CAST(closing AS DECIMAL(29,2)) AS closing
FROM sums JOIN loads USING (n)
