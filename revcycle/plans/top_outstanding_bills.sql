-- needs: claim_payment_summary
-- Reference SQL (DuckDB): the 100 bills with the largest outstanding balance.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY outstanding_amount DESC NULLS LAST, billing_id ASC NULLS LAST,
           claim_id ASC NULLS LAST, patient_id ASC NULLS LAST, encounter_id ASC NULLS LAST, payer_name ASC NULLS LAST,
           payment_method ASC NULLS LAST, claim_billing_date ASC NULLS LAST, billed_amount ASC NULLS LAST,
           paid_amount ASC NULLS LAST, claim_status ASC NULLS LAST, payment_rate ASC NULLS LAST,
           payment_bucket ASC NULLS LAST) AS INTEGER) AS rank,
         billing_id, claim_id, payer_name, claim_billing_date, outstanding_amount
  FROM claim_payment_summary
) WHERE rank <= 100
