-- needs: stg_claims_billing
-- Reference SQL (DuckDB): balance, exact 4-place payment rate and payment bucket per bill.
-- The rate is computed on integer cents so rounding is exact half away from zero.
SELECT claim_id, billing_id, patient_id, encounter_id, payer_name, payment_method,
       claim_billing_date, billed_amount, paid_amount, claim_status,
       CAST(coalesce(billed_amount, 0) - coalesce(paid_amount, 0) AS DECIMAL(19,2)) AS outstanding_amount,
       CASE WHEN billed_amount IS NULL OR billed_amount = 0 OR paid_amount IS NULL THEN NULL
            ELSE CAST(CAST(sign(paid_amount) * sign(billed_amount)
                   * ((2 * abs(CAST(paid_amount * 100 AS HUGEINT)) * 10000 + abs(CAST(billed_amount * 100 AS HUGEINT)))
                      // (2 * abs(CAST(billed_amount * 100 AS HUGEINT)))) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4))
       END AS payment_rate,
       CASE WHEN paid_amount IS NULL OR paid_amount = 0 THEN 'unpaid'
            WHEN paid_amount >= billed_amount THEN 'fully_paid'
            ELSE 'partially_paid' END AS payment_bucket
FROM stg_claims_billing
