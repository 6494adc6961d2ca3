-- needs: stg_claims_billing, stg_denials
-- Reference SQL (DuckDB): bill status against denial records.
WITH b AS (
  SELECT c.billing_id, c.claim_id, c.claim_status,
         (SELECT count(*) FROM stg_denials d WHERE d.claim_id = c.claim_id) AS denial_rows
  FROM stg_claims_billing c
)
SELECT billing_id, claim_id, claim_status, CAST(denial_rows AS BIGINT) AS denial_rows,
       CASE WHEN claim_status = 'DENIED' THEN 'denied_without_denial' ELSE 'paid_with_denial' END AS mismatch
FROM b WHERE (claim_status = 'DENIED' AND denial_rows = 0) OR (claim_status = 'PAID' AND denial_rows > 0)
