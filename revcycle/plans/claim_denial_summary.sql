-- needs: stg_claims_billing, stg_denials
-- Reference SQL (DuckDB): every bill with every denial of its claim.
SELECT c.claim_id, c.billing_id, c.patient_id, c.encounter_id, c.payer_name, c.billed_amount,
       c.claim_status, c.denial_reason AS claim_denial_reason,
       d.denial_id, d.denial_reason_code, d.denial_reason_description, d.denied_amount,
       d.denial_date, d.is_appeal_filed, d.appeal_status, d.appeal_resolution_date, d.final_outcome,
       d.denial_id IS NOT NULL AS is_denied,
       d.appeal_resolution_date IS NOT NULL AS has_appeal_resolution
FROM stg_claims_billing c
LEFT JOIN stg_denials d ON c.claim_id = d.claim_id
