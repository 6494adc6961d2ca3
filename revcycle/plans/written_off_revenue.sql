-- needs: stg_denials, stg_claims_billing
-- Reference SQL (DuckDB): written-off denials and money per payer and reason.
WITH payers AS (
  SELECT DISTINCT claim_id, payer_name FROM stg_claims_billing WHERE claim_id IS NOT NULL AND payer_name IS NOT NULL
)
SELECT p.payer_name, d.denial_reason_code, count(*) AS written_off_denials,
       CAST(coalesce(sum(d.denied_amount), 0) AS DECIMAL(28,2)) AS written_off_amount
FROM stg_denials d LEFT JOIN payers p ON d.claim_id = p.claim_id
WHERE d.final_outcome = 'WRITTEN OFF'
GROUP BY 1, 2
