-- needs: stg_claims_billing
-- Reference SQL (DuckDB): claims billed two or more times.
SELECT claim_id, count(*) AS bills, CAST(coalesce(sum(billed_amount), 0) AS DECIMAL(28,2)) AS billed_total,
       min(claim_billing_date) AS first_billing_date, max(claim_billing_date) AS last_billing_date,
       count(DISTINCT payer_name) AS payers
FROM stg_claims_billing WHERE claim_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
