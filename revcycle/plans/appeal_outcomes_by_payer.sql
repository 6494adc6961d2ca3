-- needs: stg_denials, stg_claims_billing
-- Reference SQL (DuckDB): appeal funnel per payer; a denial counts once per distinct payer of its claim.
WITH payers AS (
  SELECT DISTINCT claim_id, payer_name FROM stg_claims_billing WHERE claim_id IS NOT NULL AND payer_name IS NOT NULL
), g AS (
  SELECT p.payer_name, count(*) AS denials, count(*) FILTER (WHERE d.is_appeal_filed) AS appealed,
         count(*) FILTER (WHERE d.appeal_status = 'APPROVED') AS approved,
         count(*) FILTER (WHERE d.appeal_status = 'DENIED') AS lost,
         count(*) FILTER (WHERE d.appeal_status = 'PENDING') AS pending
  FROM stg_denials d LEFT JOIN payers p ON d.claim_id = p.claim_id GROUP BY 1
)
SELECT payer_name, denials, appealed, approved, lost, pending,
       CASE WHEN approved + lost = 0 THEN NULL ELSE CAST(CAST((2 * approved * 10000 + approved + lost) // (2 * (approved + lost)) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS win_rate
FROM g
