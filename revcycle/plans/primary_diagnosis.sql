-- needs: stg_diagnoses
-- Reference SQL (DuckDB): smallest diagnosis_id (as text) among an encounter's primary rows.
SELECT encounter_id, diagnosis_id, diagnosis_code, diagnosis_description
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY diagnosis_id ASC NULLS LAST, diagnosis_code ASC NULLS LAST,
             diagnosis_description ASC NULLS LAST) AS rn
  FROM stg_diagnoses
  WHERE is_primary_diagnosis
) WHERE rn = 1
