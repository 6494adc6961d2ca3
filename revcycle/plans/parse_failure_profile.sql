-- Reference SQL (DuckDB): raw values present and rejected by the staging parser, per typed column.
WITH counts AS (
SELECT 'patients' AS table_name, 'date_of_birth' AS column_name,
       count(*) FILTER (WHERE dob IS NOT NULL AND trim(dob, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE dob IS NOT NULL AND trim(dob, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(dob, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(dob, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'age' AS column_name,
       count(*) FILTER (WHERE age IS NOT NULL AND trim(age, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE age IS NOT NULL AND trim(age, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(age, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(TRY_CAST(trim(age, ' ') AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL, false)) AS failed
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'registration_date' AS column_name,
       count(*) FILTER (WHERE registration_date IS NOT NULL AND trim(registration_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE registration_date IS NOT NULL AND trim(registration_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(registration_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM patients
UNION ALL
SELECT 'providers' AS table_name, 'is_inhouse' AS column_name,
       count(*) FILTER (WHERE inhouse IS NOT NULL AND trim(inhouse, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE inhouse IS NOT NULL AND trim(inhouse, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(inhouse, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false)) AS failed
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'years_experience' AS column_name,
       count(*) FILTER (WHERE years_experience IS NOT NULL AND trim(years_experience, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE years_experience IS NOT NULL AND trim(years_experience, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(years_experience, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(TRY_CAST(trim(years_experience, ' ') AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL, false)) AS failed
FROM providers
UNION ALL
SELECT 'encounters' AS table_name, 'visit_date' AS column_name,
       count(*) FILTER (WHERE visit_date IS NOT NULL AND trim(visit_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE visit_date IS NOT NULL AND trim(visit_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(visit_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(visit_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'discharge_date' AS column_name,
       count(*) FILTER (WHERE discharge_date IS NOT NULL AND trim(discharge_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE discharge_date IS NOT NULL AND trim(discharge_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(discharge_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(discharge_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'length_of_stay_days' AS column_name,
       count(*) FILTER (WHERE length_of_stay IS NOT NULL AND trim(length_of_stay, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE length_of_stay IS NOT NULL AND trim(length_of_stay, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(length_of_stay, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(TRY_CAST(trim(length_of_stay, ' ') AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL, false)) AS failed
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'is_readmitted' AS column_name,
       count(*) FILTER (WHERE readmitted_flag IS NOT NULL AND trim(readmitted_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE readmitted_flag IS NOT NULL AND trim(readmitted_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(readmitted_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false)) AS failed
FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'is_primary_diagnosis' AS column_name,
       count(*) FILTER (WHERE primary_flag IS NOT NULL AND trim(primary_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE primary_flag IS NOT NULL AND trim(primary_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(primary_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false)) AS failed
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'is_chronic' AS column_name,
       count(*) FILTER (WHERE chronic_flag IS NOT NULL AND trim(chronic_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE chronic_flag IS NOT NULL AND trim(chronic_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(chronic_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false)) AS failed
FROM diagnoses
UNION ALL
SELECT 'procedures' AS table_name, 'procedure_date' AS column_name,
       count(*) FILTER (WHERE procedure_date IS NOT NULL AND trim(procedure_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE procedure_date IS NOT NULL AND trim(procedure_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(procedure_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(procedure_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM procedures
UNION ALL
SELECT 'procedures' AS table_name, 'procedure_cost' AS column_name,
       count(*) FILTER (WHERE procedure_cost IS NOT NULL AND trim(procedure_cost, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE procedure_cost IS NOT NULL AND trim(procedure_cost, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(procedure_cost, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(procedure_cost, ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed
FROM procedures
UNION ALL
SELECT 'claims_and_billing' AS table_name, 'claim_billing_date' AS column_name,
       count(*) FILTER (WHERE claim_billing_date IS NOT NULL AND trim(claim_billing_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE claim_billing_date IS NOT NULL AND trim(claim_billing_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(claim_billing_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(claim_billing_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM claims_and_billing
UNION ALL
SELECT 'claims_and_billing' AS table_name, 'billed_amount' AS column_name,
       count(*) FILTER (WHERE billed_amount IS NOT NULL AND trim(billed_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE billed_amount IS NOT NULL AND trim(billed_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(billed_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(billed_amount, ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed
FROM claims_and_billing
UNION ALL
SELECT 'claims_and_billing' AS table_name, 'paid_amount' AS column_name,
       count(*) FILTER (WHERE paid_amount IS NOT NULL AND trim(paid_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE paid_amount IS NOT NULL AND trim(paid_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(paid_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(paid_amount, ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed
FROM claims_and_billing
UNION ALL
SELECT 'denials' AS table_name, 'denied_amount' AS column_name,
       count(*) FILTER (WHERE denied_amount IS NOT NULL AND trim(denied_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE denied_amount IS NOT NULL AND trim(denied_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(denied_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(denied_amount, ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed
FROM denials
UNION ALL
SELECT 'denials' AS table_name, 'denial_date' AS column_name,
       count(*) FILTER (WHERE denial_date IS NOT NULL AND trim(denial_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE denial_date IS NOT NULL AND trim(denial_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(denial_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(denial_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM denials
UNION ALL
SELECT 'denials' AS table_name, 'is_appeal_filed' AS column_name,
       count(*) FILTER (WHERE appeal_filed IS NOT NULL AND trim(appeal_filed, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE appeal_filed IS NOT NULL AND trim(appeal_filed, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(appeal_filed, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false)) AS failed
FROM denials
UNION ALL
SELECT 'denials' AS table_name, 'appeal_resolution_date' AS column_name,
       count(*) FILTER (WHERE appeal_resolution_date IS NOT NULL AND trim(appeal_resolution_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN')) AS raw_values,
       count(*) FILTER (WHERE appeal_resolution_date IS NOT NULL AND trim(appeal_resolution_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(appeal_resolution_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(appeal_resolution_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false)) AS failed
FROM denials
)
SELECT table_name, column_name, raw_values, failed,
       CASE WHEN raw_values = 0 THEN NULL ELSE CAST(CAST((2 * failed * 10000 + raw_values) // (2 * raw_values) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS failure_rate
FROM counts
