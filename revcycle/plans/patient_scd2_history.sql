-- Reference SQL (DuckDB): type-2 history of patient address and coverage over all loads.
WITH nulled AS (
  SELECT
    CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN trim(first_name, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE first_name END AS first_name,
    CASE WHEN trim(last_name, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE last_name END AS last_name,
    CASE WHEN trim(dob, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE dob END AS dob,
    CASE WHEN trim(age, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE age END AS age,
    CASE WHEN trim(gender, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE gender END AS gender,
    CASE WHEN trim(ethnicity, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE ethnicity END AS ethnicity,
    CASE WHEN trim(insurance_type, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE insurance_type END AS insurance_type,
    CASE WHEN trim(marital_status, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE marital_status END AS marital_status,
    CASE WHEN trim(address, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE address END AS address,
    CASE WHEN trim(city, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE city END AS city,
    CASE WHEN trim(state, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE state END AS state,
    CASE WHEN trim(zip, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE zip END AS zip,
    CASE WHEN trim(phone, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE phone END AS phone,
    CASE WHEN trim(email, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE email END AS email,
    CASE WHEN trim(registration_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE registration_date END AS registration_date,
    _source_file, _loaded_at
  FROM patients
), per_load AS (
  SELECT *, row_number() OVER (
    PARTITION BY patient_id, _loaded_at
    ORDER BY _source_file DESC NULLS LAST, patient_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      dob DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, ethnicity DESC NULLS LAST,
      insurance_type DESC NULLS LAST, marital_status DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST, zip DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST,
      registration_date DESC NULLS LAST) AS rn
  FROM nulled WHERE patient_id IS NOT NULL
), versions AS (
  SELECT patient_id AS k, trim(patient_id, ' ') AS patient_id, trim(address, ' ') AS address, trim(city, ' ') AS city,
         upper(trim(state, ' ')) AS state, trim(zip, ' ') AS zip_code, upper(trim(insurance_type, ' ')) AS insurance_type,
         upper(trim(marital_status, ' ')) AS marital_status, _loaded_at
  FROM per_load WHERE rn = 1
), flagged AS (
  SELECT *, lag(_loaded_at) OVER w IS NULL
      OR address IS DISTINCT FROM lag(address) OVER w OR city IS DISTINCT FROM lag(city) OVER w
      OR state IS DISTINCT FROM lag(state) OVER w OR zip_code IS DISTINCT FROM lag(zip_code) OVER w
      OR insurance_type IS DISTINCT FROM lag(insurance_type) OVER w
      OR marital_status IS DISTINCT FROM lag(marital_status) OVER w AS keep
  FROM versions WINDOW w AS (PARTITION BY k ORDER BY _loaded_at)
), kept AS (
  SELECT *, lead(_loaded_at) OVER (PARTITION BY k ORDER BY _loaded_at) AS valid_to FROM flagged WHERE keep
)
SELECT patient_id, address, city, state, zip_code, insurance_type, marital_status, _loaded_at AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM kept
