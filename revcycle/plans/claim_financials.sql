-- needs: claim_payment_summary, claim_denial_summary, claim_cycle_times
-- Reference SQL (DuckDB): payment facts x denial facts x cycle times on claim_id.
SELECT p.claim_id, p.billing_id, p.patient_id, p.encounter_id, p.payer_name, p.payment_method,
       p.claim_status, p.billed_amount, p.paid_amount, p.outstanding_amount, p.payment_rate,
       p.payment_bucket, d.is_denied, d.denial_reason_code, d.denial_reason_description,
       d.denied_amount, d.denial_date, d.is_appeal_filed, d.appeal_status,
       d.appeal_resolution_date, d.final_outcome, t.visit_date, t.discharge_date,
       t.claim_billing_date, t.days_visit_to_billing, t.days_discharge_to_billing
FROM claim_payment_summary p
LEFT JOIN claim_denial_summary d ON p.claim_id = d.claim_id
LEFT JOIN claim_cycle_times t ON p.claim_id = t.claim_id
