-- needs: stg_claims_billing, stg_encounters, stg_denials, stg_appeals, stg_payments
-- Reference SQL (DuckDB): all dated steps of each bill, ordered by a window per bill.
WITH bills AS (SELECT row_number() OVER () AS bill, * FROM stg_claims_billing),
     steps AS (
  SELECT bill, visit_date AS day, 1 AS step FROM bills JOIN stg_encounters e USING (encounter_id)
  UNION SELECT bill, discharge_date, 2 FROM bills JOIN stg_encounters e USING (encounter_id)
  UNION SELECT bill, claim_billing_date, 3 FROM bills
  UNION SELECT bill, denial_date, 4 FROM bills JOIN stg_denials d USING (claim_id)
  UNION SELECT bill, filed_date, 5 FROM bills JOIN stg_denials d USING (claim_id) JOIN stg_appeals a USING (denial_id)
  UNION SELECT bill, appeal_resolution_date, 6 FROM bills JOIN stg_denials d USING (claim_id)
  UNION SELECT bill, payment_date, 7 FROM bills JOIN stg_payments p USING (billing_id) WHERE payment_amount > 0),
     moves AS (
  SELECT bill, step AS a, lead(step) OVER later AS b, lead(day) OVER later - day AS days
  FROM steps WHERE day IS NOT NULL WINDOW later AS (PARTITION BY bill ORDER BY day, step)),
     ranked AS (
  SELECT payer_name, m.*, row_number() OVER (PARTITION BY payer_name, a, b ORDER BY days) AS place,
         count(*) OVER (PARTITION BY payer_name, a, b) AS n
  FROM moves m JOIN bills USING (bill)),
     names AS (SELECT ['visit', 'discharge', 'billed', 'denied', 'appealed', 'resolved', 'paid'] AS name)
SELECT payer_name, name[a] AS from_step, name[b] AS to_step, count(*) AS transitions, count(DISTINCT bill) AS bills,
       CAST(min(days) FILTER (WHERE 2 * place >= n) AS INTEGER) AS median_days,
       CAST(min(days) FILTER (WHERE 10 * place >= 9 * n) AS INTEGER) AS p90_days
FROM ranked CROSS JOIN names GROUP BY payer_name, a, b, name
