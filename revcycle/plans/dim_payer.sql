-- needs: stg_claims_billing
-- Reference SQL (DuckDB): payer dimension.
SELECT payer_name, count(*) AS bills, min(claim_billing_date) AS first_billing_date, max(claim_billing_date) AS last_billing_date
FROM stg_claims_billing WHERE payer_name IS NOT NULL GROUP BY 1
