-- needs: stg_claims_billing, stg_encounters, stg_diagnoses
-- Reference SQL (DuckDB): the distinct values of each factor per bill, then rates in whole ten-thousandths.
WITH bills AS (
  SELECT row_number() OVER () AS bill, * FROM stg_claims_billing WHERE claim_status IN ('PAID', 'DENIED')),
     visits AS (
  SELECT bill, e.*, claim_billing_date - visit_date AS days FROM bills JOIN stg_encounters e USING (encounter_id)),
     found AS (
  SELECT bill, 'payer_name' AS factor, payer_name AS value FROM bills
  UNION SELECT bill, 'department', department FROM visits
  UNION SELECT bill, 'visit_type', visit_type FROM visits
  UNION SELECT bill, 'admission_type', admission_type FROM visits
  UNION SELECT bill, 'provider_id', provider_id FROM visits
  UNION SELECT bill, 'diagnosis_code', d.diagnosis_code FROM bills JOIN stg_diagnoses d USING (encounter_id)
  UNION SELECT bill, 'billing_delay', CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
               WHEN days <= 90 THEN '61-90' WHEN days > 90 THEN '90+' END FROM visits),
     factors AS (SELECT unnest(['payer_name', 'department', 'visit_type', 'admission_type', 'provider_id',
                                'diagnosis_code', 'billing_delay']) AS factor),
     counted AS (
  SELECT f.factor, v.value, count(*) AS bills, count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_bills
  FROM bills b CROSS JOIN factors f
  LEFT JOIN found v ON v.bill = b.bill AND v.factor = f.factor AND v.value IS NOT NULL
  GROUP BY 1, 2),
     total AS (SELECT count(*) AS n, count(*) FILTER (WHERE claim_status = 'DENIED') AS d FROM bills)
SELECT factor, value, bills, denied_bills,
       CAST((20000 * denied_bills + bills) // (2 * bills) * 0.0001 AS DECIMAL(24,4)) AS denial_rate,
       CASE WHEN d > 0 THEN CAST((20000 * denied_bills * n + bills * d) // (2 * bills * d) * 0.0001 AS DECIMAL(24,4))
       END AS lift
FROM counted CROSS JOIN total
