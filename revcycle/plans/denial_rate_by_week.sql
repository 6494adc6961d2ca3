-- needs: stg_claims_billing
-- Reference SQL (DuckDB): weekly denial rate per payer among decided bills.
WITH g AS (
  SELECT CAST(date_trunc('week', claim_billing_date) AS DATE) AS week_start, payer_name, count(*) AS bills,
         count(*) FILTER (WHERE claim_status IN ('PAID', 'DENIED')) AS decided_bills,
         count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_bills
  FROM stg_claims_billing WHERE claim_billing_date IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, payer_name, bills, decided_bills, denied_bills,
       CASE WHEN decided_bills = 0 THEN NULL ELSE CAST(CAST((2 * denied_bills * 10000 + decided_bills) // (2 * decided_bills) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS denial_rate
FROM g
