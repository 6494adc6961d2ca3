-- Reference SQL (DuckDB) for stg_diagnoses: newest version of each raw diagnosis_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(diagnosis_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_id END AS diagnosis_id,
    CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS encounter_id,
    CASE WHEN trim(diagnosis_code, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_code END AS diagnosis_code,
    CASE WHEN trim(diagnosis_description, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_description END AS diagnosis_description,
    CASE WHEN trim(primary_flag, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE primary_flag END AS primary_flag,
    CASE WHEN trim(chronic_flag, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE chronic_flag END AS chronic_flag,
    _source_file, _loaded_at
  FROM diagnoses
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY diagnosis_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, diagnosis_id DESC NULLS LAST, encounter_id DESC NULLS LAST, diagnosis_code DESC NULLS LAST, diagnosis_description DESC NULLS LAST, primary_flag DESC NULLS LAST, chronic_flag DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(diagnosis_id, ' ') AS diagnosis_id,
    trim(encounter_id, ' ') AS encounter_id,
    upper(trim(diagnosis_code, ' ')) AS diagnosis_code,
    trim(diagnosis_description, ' ') AS diagnosis_description,
    CASE WHEN lower(trim(primary_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(trim(primary_flag, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_primary_diagnosis,
    CASE WHEN lower(trim(chronic_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(trim(chronic_flag, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_chronic,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
