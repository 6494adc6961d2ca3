-- Reference SQL (DuckDB) for stg_providers: newest version of each raw provider_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE provider_id END AS provider_id,
    CASE WHEN trim(name, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE name END AS name,
    CASE WHEN trim(department, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE department END AS department,
    CASE WHEN trim(specialty, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE specialty END AS specialty,
    CASE WHEN trim(npi, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE npi END AS npi,
    CASE WHEN trim(inhouse, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE inhouse END AS inhouse,
    CASE WHEN trim(location, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE location END AS location,
    CASE WHEN trim(years_experience, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE years_experience END AS years_experience,
    CASE WHEN trim(contact_info, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE contact_info END AS contact_info,
    CASE WHEN trim(email, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE email END AS email,
    _source_file, _loaded_at
  FROM providers
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY provider_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, provider_id DESC NULLS LAST, name DESC NULLS LAST, department DESC NULLS LAST, specialty DESC NULLS LAST, npi DESC NULLS LAST, inhouse DESC NULLS LAST, location DESC NULLS LAST, years_experience DESC NULLS LAST, contact_info DESC NULLS LAST, email DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(provider_id, ' ') AS provider_id,
    trim(name, ' ') AS provider_name,
    trim(department, ' ') AS department,
    trim(specialty, ' ') AS specialty,
    trim(npi, ' ') AS npi,
    CASE WHEN lower(trim(inhouse, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(trim(inhouse, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_inhouse,
    upper(trim(location, ' ')) AS location_state,
    CASE WHEN regexp_full_match(trim(years_experience, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(years_experience, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS years_experience,
    trim(contact_info, ' ') AS contact_info,
    lower(trim(email, ' ')) AS email,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
