-- needs: stg_payments, stg_claims_billing
-- Reference SQL (DuckDB): each bill row with its own payments summed, then per payer and month.
WITH bills AS (
  SELECT row_number() OVER () AS bill, billing_id, payer_name, claim_billing_date AS billed_on, billed_amount
  FROM stg_claims_billing WHERE claim_billing_date IS NOT NULL),
     paid AS (
  SELECT bill, sum(payment_amount) FILTER (WHERE payment_date - billed_on <= 30) AS a,
         sum(payment_amount) FILTER (WHERE payment_date - billed_on <= 60) AS b,
         sum(payment_amount) FILTER (WHERE payment_date - billed_on <= 90) AS c, sum(payment_amount) AS d
  FROM bills JOIN stg_payments USING (billing_id) GROUP BY 1)
SELECT payer_name, CAST(date_trunc('month', billed_on) AS DATE) AS billing_month, count(*) AS bills,
       CAST(coalesce(sum(billed_amount), 0) AS DECIMAL(28,2)) AS billed,
       CAST(coalesce(sum(a), 0) AS DECIMAL(28,2)) AS paid_30, CAST(coalesce(sum(b), 0) AS DECIMAL(28,2)) AS paid_60,
       CAST(coalesce(sum(c), 0) AS DECIMAL(28,2)) AS paid_90, CAST(coalesce(sum(d), 0) AS DECIMAL(28,2)) AS paid_total
FROM bills LEFT JOIN paid USING (bill)
GROUP BY 1, 2
