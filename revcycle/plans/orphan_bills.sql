-- needs: stg_claims_billing, stg_encounters
-- Reference SQL (DuckDB): bills whose encounter does not exist.
SELECT billing_id, claim_id, encounter_id, payer_name, billed_amount FROM stg_claims_billing c
WHERE encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_encounters e WHERE e.encounter_id = c.encounter_id)
