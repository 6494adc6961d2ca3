-- Reference SQL (DuckDB) for stg_procedures: newest version of each raw procedure_id
-- (null tokens read as NULL, untrimmed), then trimmed, typed and parsed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(procedure_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_id END AS procedure_id,
    CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS encounter_id,
    CASE WHEN trim(procedure_code, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_code END AS procedure_code,
    CASE WHEN trim(procedure_description, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_description END AS procedure_description,
    CASE WHEN trim(procedure_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_date END AS procedure_date,
    CASE WHEN trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE provider_id END AS provider_id,
    CASE WHEN trim(procedure_cost, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_cost END AS procedure_cost,
    _source_file, _loaded_at
  FROM procedures
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY procedure_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, procedure_id DESC NULLS LAST, encounter_id DESC NULLS LAST, procedure_code DESC NULLS LAST, procedure_description DESC NULLS LAST, procedure_date DESC NULLS LAST, provider_id DESC NULLS LAST, procedure_cost DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(procedure_id, ' ') AS procedure_id,
    trim(encounter_id, ' ') AS encounter_id,
    trim(procedure_code, ' ') AS procedure_code,
    trim(procedure_description, ' ') AS procedure_description,
    CASE WHEN regexp_full_match(trim(procedure_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(procedure_date, ' '), '%d-%m-%Y') AS DATE) END AS procedure_date,
    trim(provider_id, ' ') AS provider_id,
    CASE WHEN regexp_full_match(trim(procedure_cost, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(procedure_cost, ' ') AS DECIMAL(18,2)) END AS procedure_cost,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
