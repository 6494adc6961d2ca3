-- needs: stg_encounters
-- Reference SQL (DuckDB): encounters per attending provider and day.
SELECT provider_id, visit_date, count(*) AS encounters, count(*) FILTER (WHERE visit_type = 'INPATIENT') AS inpatient,
       count(DISTINCT patient_id) AS patients
FROM stg_encounters WHERE provider_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2
