-- Reference SQL (DuckDB) for stg_denials: newest version of each raw denial_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(claim_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE claim_id END AS claim_id,
    CASE WHEN trim(denial_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_id END AS denial_id,
    CASE WHEN trim(denial_reason_code, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_reason_code END AS denial_reason_code,
    CASE WHEN trim(denial_reason_description, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_reason_description END AS denial_reason_description,
    CASE WHEN trim(denied_amount, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denied_amount END AS denied_amount,
    CASE WHEN trim(denial_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_date END AS denial_date,
    CASE WHEN trim(appeal_filed, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE appeal_filed END AS appeal_filed,
    CASE WHEN trim(appeal_status, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE appeal_status END AS appeal_status,
    CASE WHEN trim(appeal_resolution_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE appeal_resolution_date END AS appeal_resolution_date,
    CASE WHEN trim(final_outcome, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE final_outcome END AS final_outcome,
    _source_file, _loaded_at
  FROM denials
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY denial_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, claim_id DESC NULLS LAST, denial_id DESC NULLS LAST, denial_reason_code DESC NULLS LAST, denial_reason_description DESC NULLS LAST, denied_amount DESC NULLS LAST, denial_date DESC NULLS LAST, appeal_filed DESC NULLS LAST, appeal_status DESC NULLS LAST, appeal_resolution_date DESC NULLS LAST, final_outcome DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(claim_id, ' ') AS claim_id,
    trim(denial_id, ' ') AS denial_id,
    upper(trim(denial_reason_code, ' ')) AS denial_reason_code,
    trim(denial_reason_description, ' ') AS denial_reason_description,
    CASE WHEN regexp_full_match(trim(denied_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(denied_amount, ' ') AS DECIMAL(18,2)) END AS denied_amount,
    CASE WHEN regexp_full_match(trim(denial_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(denial_date, ' '), '%d-%m-%Y') AS DATE) END AS denial_date,
    CASE WHEN lower(trim(appeal_filed, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(trim(appeal_filed, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_appeal_filed,
    upper(trim(appeal_status, ' ')) AS appeal_status,
    CASE WHEN regexp_full_match(trim(appeal_resolution_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(appeal_resolution_date, ' '), '%d-%m-%Y') AS DATE) END AS appeal_resolution_date,
    upper(trim(final_outcome, ' ')) AS final_outcome,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
