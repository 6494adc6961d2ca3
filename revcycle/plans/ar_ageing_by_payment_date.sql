-- needs: stg_payments, stg_claims_billing
-- Reference SQL (DuckDB): open balances by the days since the last payment.
WITH paid AS (
  SELECT billing_id, sum(payment_amount) AS posted, max(payment_date) FILTER (WHERE payment_amount > 0) AS last_day
  FROM stg_payments WHERE billing_id IS NOT NULL GROUP BY 1),
     dated AS (
  SELECT c.billing_id, payer_name, claim_billing_date, coalesce(billed_amount, 0) AS billed_amount,
         coalesce(posted, 0) AS posted, last_day,
         greatest((SELECT max(payment_date) FROM stg_payments), (SELECT max(claim_billing_date) FROM stg_claims_billing))
           AS as_of_date
  FROM stg_claims_billing c LEFT JOIN paid p ON c.billing_id = p.billing_id),
     aged AS (SELECT *, CAST(as_of_date - coalesce(last_day, claim_billing_date) AS INTEGER) AS days_idle FROM dated)
SELECT billing_id, payer_name, claim_billing_date, CAST(billed_amount AS DECIMAL(18,2)) AS billed_amount,
       CAST(posted AS DECIMAL(28,2)) AS posted, CAST(billed_amount - posted AS DECIMAL(29,2)) AS balance,
       last_day AS last_payment_date, as_of_date, days_idle,
       CASE WHEN days_idle <= 30 THEN '0-30' WHEN days_idle <= 60 THEN '31-60' WHEN days_idle <= 90 THEN '61-90'
            ELSE '90+' END AS ageing_bucket
FROM aged WHERE billed_amount > posted
