-- needs: claim_financials, stg_claims_billing
-- Reference SQL (DuckDB): open balances aged against the latest billing date.
WITH as_of AS (SELECT max(claim_billing_date) AS as_of_date FROM stg_claims_billing)
SELECT f.claim_id, f.billing_id, f.patient_id, f.payer_name, f.claim_status, f.billed_amount,
       f.paid_amount, f.outstanding_amount, f.claim_billing_date, a.as_of_date,
       CAST(a.as_of_date - f.claim_billing_date AS INTEGER) AS days_outstanding,
       CASE WHEN a.as_of_date - f.claim_billing_date <= 30 THEN '0-30'
            WHEN a.as_of_date - f.claim_billing_date <= 60 THEN '31-60'
            WHEN a.as_of_date - f.claim_billing_date <= 90 THEN '61-90'
            ELSE '90+' END AS ageing_bucket
FROM claim_financials f CROSS JOIN as_of a
WHERE f.outstanding_amount > 0
