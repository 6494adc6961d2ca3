-- needs: claim_payment_summary, stg_denials, stg_encounters
-- Reference SQL (DuckDB): one stage and one department per bill, looked up bill by bill.
WITH staged AS (
  SELECT payer_name, outstanding_amount,
         (SELECT min(department) FROM stg_encounters e WHERE e.encounter_id = b.encounter_id) AS department,
         CASE WHEN outstanding_amount <= 0 THEN 'settled'
              WHEN EXISTS (SELECT 1 FROM stg_denials d WHERE d.claim_id = b.claim_id AND final_outcome = 'WRITTEN OFF')
                THEN 'written_off'
              WHEN EXISTS (SELECT 1 FROM stg_denials d WHERE d.claim_id = b.claim_id AND appeal_status = 'PENDING')
                THEN 'in_appeal'
              WHEN claim_status = 'DENIED' OR EXISTS (SELECT 1 FROM stg_denials d WHERE d.claim_id = b.claim_id)
                THEN 'denied'
              ELSE 'awaiting_payment' END AS stage
  FROM claim_payment_summary b)
SELECT payer_name, department, stage, count(*) AS bills, CAST(sum(outstanding_amount) AS DECIMAL(29,2)) AS outstanding
FROM staged GROUP BY 1, 2, 3
