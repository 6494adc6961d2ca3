-- needs: stg_encounters
-- Reference SQL (DuckDB): discharge before visit, and stay length disagreeing with the dates.
SELECT encounter_id, visit_date, discharge_date, length_of_stay_days, 'discharge_before_visit' AS anomaly
FROM stg_encounters WHERE discharge_date < visit_date
UNION ALL
SELECT encounter_id, visit_date, discharge_date, length_of_stay_days, 'stay_mismatch'
FROM stg_encounters
WHERE visit_date IS NOT NULL AND discharge_date IS NOT NULL AND length_of_stay_days IS NOT NULL
  AND length_of_stay_days <> (discharge_date - visit_date)
