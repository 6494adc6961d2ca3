-- needs: stg_encounters, stg_procedures, stg_claims_billing, stg_denials
-- Reference SQL (DuckDB): every day between the earliest and latest record date.
WITH d AS (
  SELECT visit_date AS d FROM stg_encounters UNION ALL SELECT discharge_date FROM stg_encounters
  UNION ALL SELECT procedure_date FROM stg_procedures UNION ALL SELECT claim_billing_date FROM stg_claims_billing
  UNION ALL SELECT denial_date FROM stg_denials UNION ALL SELECT appeal_resolution_date FROM stg_denials
), span AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span WHERE lo IS NOT NULL)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(day(calendar_date) AS INTEGER) AS day_of_month,
       CAST(isodow(calendar_date) AS INTEGER) AS day_of_week, isodow(calendar_date) >= 6 AS is_weekend
FROM days
