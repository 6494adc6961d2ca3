-- Reference SQL (DuckDB) for stg_encounters: newest version of each raw encounter_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS encounter_id,
    CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE provider_id END AS provider_id,
    CASE WHEN trim(visit_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE visit_date END AS visit_date,
    CASE WHEN trim(visit_type, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE visit_type END AS visit_type,
    CASE WHEN trim(department, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE department END AS department,
    CASE WHEN trim(reason_for_visit, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE reason_for_visit END AS reason_for_visit,
    CASE WHEN trim(diagnosis_code, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_code END AS diagnosis_code,
    CASE WHEN trim(admission_type, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE admission_type END AS admission_type,
    CASE WHEN trim(discharge_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE discharge_date END AS discharge_date,
    CASE WHEN trim(length_of_stay, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE length_of_stay END AS length_of_stay,
    CASE WHEN trim(status, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE status END AS status,
    CASE WHEN trim(readmitted_flag, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE readmitted_flag END AS readmitted_flag,
    _source_file, _loaded_at
  FROM encounters
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, encounter_id DESC NULLS LAST, patient_id DESC NULLS LAST, provider_id DESC NULLS LAST, visit_date DESC NULLS LAST, visit_type DESC NULLS LAST, department DESC NULLS LAST, reason_for_visit DESC NULLS LAST, diagnosis_code DESC NULLS LAST, admission_type DESC NULLS LAST, discharge_date DESC NULLS LAST, length_of_stay DESC NULLS LAST, status DESC NULLS LAST, readmitted_flag DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(encounter_id, ' ') AS encounter_id,
    trim(patient_id, ' ') AS patient_id,
    trim(provider_id, ' ') AS provider_id,
    CASE WHEN regexp_full_match(trim(visit_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(visit_date, ' '), '%d-%m-%Y') AS DATE) END AS visit_date,
    upper(trim(visit_type, ' ')) AS visit_type,
    trim(department, ' ') AS department,
    trim(reason_for_visit, ' ') AS reason_for_visit,
    trim(diagnosis_code, ' ') AS primary_diagnosis_code,
    upper(trim(admission_type, ' ')) AS admission_type,
    CASE WHEN regexp_full_match(trim(discharge_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(discharge_date, ' '), '%d-%m-%Y') AS DATE) END AS discharge_date,
    CASE WHEN regexp_full_match(trim(length_of_stay, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(length_of_stay, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS length_of_stay_days,
    upper(trim(status, ' ')) AS encounter_status,
    CASE WHEN lower(trim(readmitted_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(trim(readmitted_flag, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_readmitted,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
