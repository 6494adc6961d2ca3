-- Reference SQL (DuckDB) for stg_patients: newest version of each raw patient_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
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
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY patient_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, patient_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, ethnicity DESC NULLS LAST, insurance_type DESC NULLS LAST, marital_status DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, registration_date DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(patient_id, ' ') AS patient_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    CASE WHEN regexp_full_match(trim(dob, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(dob, ' '), '%d-%m-%Y') AS DATE) END AS date_of_birth,
    CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(age, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS age,
    upper(trim(gender, ' ')) AS gender,
    upper(trim(ethnicity, ' ')) AS ethnicity,
    upper(trim(insurance_type, ' ')) AS insurance_type,
    upper(trim(marital_status, ' ')) AS marital_status,
    trim(address, ' ') AS address,
    trim(city, ' ') AS city,
    upper(trim(state, ' ')) AS state,
    trim(zip, ' ') AS zip_code,
    trim(phone, ' ') AS phone,
    lower(trim(email, ' ')) AS email,
    CASE WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%d-%m-%Y') AS DATE) END AS registration_date,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
