-- needs: stg_encounters
-- Reference SQL (DuckDB): encounters within 30 days of the patient's previous one.
WITH o AS (
  SELECT encounter_id, patient_id, visit_date,
         lag(encounter_id) OVER w AS previous_encounter_id,
         lag(coalesce(discharge_date, visit_date)) OVER w AS anchor,
         lag(1) OVER w AS has_previous
  FROM stg_encounters WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date, encounter_id NULLS LAST, discharge_date NULLS LAST)
)
SELECT encounter_id, patient_id, previous_encounter_id, CAST(visit_date - anchor AS INTEGER) AS days_since_previous
FROM o WHERE has_previous IS NOT NULL AND visit_date - anchor BETWEEN 0 AND 30
