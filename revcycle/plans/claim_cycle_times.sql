-- needs: stg_claims_billing, stg_encounters
-- Reference SQL (DuckDB): signed days from visit and discharge to billing.
SELECT c.claim_id, c.billing_id, c.encounter_id, e.visit_date, e.discharge_date,
       e.length_of_stay_days, c.claim_billing_date,
       CAST(c.claim_billing_date - e.visit_date AS INTEGER) AS days_visit_to_billing,
       CAST(c.claim_billing_date - e.discharge_date AS INTEGER) AS days_discharge_to_billing
FROM stg_claims_billing c
LEFT JOIN stg_encounters e ON c.encounter_id = e.encounter_id
