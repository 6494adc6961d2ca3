-- needs: stg_claims_billing, stg_denials
-- Reference SQL (DuckDB): share of bills paid with no denial on their claim, per payer.
WITH g AS (
  SELECT payer_name, count(*) AS bills,
         count(*) FILTER (WHERE claim_status = 'PAID' AND NOT EXISTS (
           SELECT 1 FROM stg_denials d WHERE d.claim_id = c.claim_id)) AS clean_bills
  FROM stg_claims_billing c GROUP BY 1
)
SELECT payer_name, bills, clean_bills,
       CAST(CAST((2 * clean_bills * 10000 + bills) // (2 * bills) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) AS clean_rate
FROM g
