-- Reference SQL (DuckDB): per raw table and delivered file, values the staging parsers reject.
SELECT 'patients' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN dob IS NOT NULL AND trim(dob, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(dob, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(dob, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END
      + CASE WHEN age IS NOT NULL AND trim(age, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(age, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(TRY_CAST(trim(age, ' ') AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL, false) THEN 1 ELSE 0 END
      + CASE WHEN registration_date IS NOT NULL AND trim(registration_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(registration_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END AS bad
    FROM patients) GROUP BY _source_file
UNION ALL
SELECT 'providers' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN inhouse IS NOT NULL AND trim(inhouse, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(inhouse, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false) THEN 1 ELSE 0 END
      + CASE WHEN years_experience IS NOT NULL AND trim(years_experience, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(years_experience, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(TRY_CAST(trim(years_experience, ' ') AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL, false) THEN 1 ELSE 0 END AS bad
    FROM providers) GROUP BY _source_file
UNION ALL
SELECT 'encounters' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN visit_date IS NOT NULL AND trim(visit_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(visit_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(visit_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END
      + CASE WHEN discharge_date IS NOT NULL AND trim(discharge_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(discharge_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(discharge_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END
      + CASE WHEN length_of_stay IS NOT NULL AND trim(length_of_stay, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(length_of_stay, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(TRY_CAST(trim(length_of_stay, ' ') AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL, false) THEN 1 ELSE 0 END
      + CASE WHEN readmitted_flag IS NOT NULL AND trim(readmitted_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(readmitted_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false) THEN 1 ELSE 0 END AS bad
    FROM encounters) GROUP BY _source_file
UNION ALL
SELECT 'diagnoses' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN primary_flag IS NOT NULL AND trim(primary_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(primary_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false) THEN 1 ELSE 0 END
      + CASE WHEN chronic_flag IS NOT NULL AND trim(chronic_flag, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(chronic_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false) THEN 1 ELSE 0 END AS bad
    FROM diagnoses) GROUP BY _source_file
UNION ALL
SELECT 'procedures' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN procedure_date IS NOT NULL AND trim(procedure_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(procedure_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(procedure_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END
      + CASE WHEN procedure_cost IS NOT NULL AND trim(procedure_cost, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(procedure_cost, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(procedure_cost, ' ') AS DECIMAL(18,2)) IS NOT NULL, false) THEN 1 ELSE 0 END AS bad
    FROM procedures) GROUP BY _source_file
UNION ALL
SELECT 'claims_and_billing' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN claim_billing_date IS NOT NULL AND trim(claim_billing_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(claim_billing_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(claim_billing_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END
      + CASE WHEN billed_amount IS NOT NULL AND trim(billed_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(billed_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(billed_amount, ' ') AS DECIMAL(18,2)) IS NOT NULL, false) THEN 1 ELSE 0 END
      + CASE WHEN paid_amount IS NOT NULL AND trim(paid_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(paid_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(paid_amount, ' ') AS DECIMAL(18,2)) IS NOT NULL, false) THEN 1 ELSE 0 END AS bad
    FROM claims_and_billing) GROUP BY _source_file
UNION ALL
SELECT 'denials' AS table_name, _source_file, count(*) AS rows, CAST(sum(bad) AS BIGINT) AS failed_values,
       count(*) FILTER (WHERE bad > 0) AS rows_with_failures
FROM (SELECT _source_file,
      CASE WHEN denied_amount IS NOT NULL AND trim(denied_amount, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(regexp_full_match(trim(denied_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(denied_amount, ' ') AS DECIMAL(18,2)) IS NOT NULL, false) THEN 1 ELSE 0 END
      + CASE WHEN denial_date IS NOT NULL AND trim(denial_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(denial_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(denial_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END
      + CASE WHEN appeal_filed IS NOT NULL AND trim(appeal_filed, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(lower(trim(appeal_filed, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'), false) THEN 1 ELSE 0 END
      + CASE WHEN appeal_resolution_date IS NOT NULL AND trim(appeal_resolution_date, ' ') NOT IN ('', 'NULL', 'null', 'NaN') AND NOT coalesce(CAST(try_strptime(trim(appeal_resolution_date, ' '), '%d-%m-%Y') AS DATE) IS NOT NULL AND regexp_full_match(trim(appeal_resolution_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'), false) THEN 1 ELSE 0 END AS bad
    FROM denials) GROUP BY _source_file
