-- needs: claim_financials
-- Reference SQL (DuckDB): payer scorecard; means and ratios computed exactly on integers.
WITH g AS (
  SELECT payer_name, count(DISTINCT claim_id) AS cc,
         sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
         sum(outstanding_amount) AS total_outstanding,
         sum(CAST(payment_rate * 10000 AS HUGEINT)) AS rate_units, count(payment_rate) AS rate_n,
         count(*) FILTER (WHERE is_denied) AS dc,
         sum(CAST(days_visit_to_billing AS HUGEINT)) AS days_sum, count(days_visit_to_billing) AS days_n
  FROM claim_financials GROUP BY payer_name
)
SELECT payer_name, CAST(cc AS BIGINT) AS claim_count,
       CAST(total_billed AS DECIMAL(28,2)) AS total_billed,
       CAST(total_paid AS DECIMAL(28,2)) AS total_paid,
       CAST(total_outstanding AS DECIMAL(29,2)) AS total_outstanding,
       CASE WHEN rate_n = 0 THEN NULL ELSE CAST(CAST(sign(rate_units) * ((2 * abs(rate_units) + rate_n) // (2 * rate_n)) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS avg_payment_rate,
       CAST(dc AS BIGINT) AS denied_claim_count,
       CASE WHEN cc = 0 THEN NULL ELSE CAST(CAST((2 * dc * 10000 + cc) // (2 * cc) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS denial_rate,
       CASE WHEN days_n = 0 THEN NULL ELSE CAST(CAST(sign(days_sum) * ((2 * abs(days_sum) * 100 + days_n) // (2 * days_n)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) END AS avg_days_visit_to_billing
FROM g
