-- Reference SQL (DuckDB) for stg_appeals: newest version of each raw appeal_id, typed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(appeal_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE appeal_id END AS appeal_id,
    CASE WHEN trim(denial_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_id END AS denial_id,
    CASE WHEN trim(filed_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE filed_date END AS filed_date,
    CASE WHEN trim(appeal_level, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE appeal_level END AS appeal_level,
    CASE WHEN trim(documents, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE documents END AS documents,
    CASE WHEN trim(peer_review, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE peer_review END AS peer_review,
    CASE WHEN trim(filed_by, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE filed_by END AS filed_by,
    _source_file, _loaded_at
  FROM appeals
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY appeal_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, appeal_id DESC NULLS LAST, denial_id DESC NULLS LAST, filed_date DESC NULLS LAST, appeal_level DESC NULLS LAST, documents DESC NULLS LAST, peer_review DESC NULLS LAST, filed_by DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(appeal_id, ' ') AS appeal_id,
    trim(denial_id, ' ') AS denial_id,
    CASE WHEN regexp_full_match(trim(filed_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(filed_date, ' '), '%d-%m-%Y') AS DATE) END AS filed_date,
    upper(trim(appeal_level, ' ')) AS appeal_level,
    [lower(trim(part, ' ')) FOR part IN string_split(documents, ';') IF trim(part, ' ') <> ''] AS documents,
    CASE WHEN lower(trim(peer_review, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(trim(peer_review, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_peer_reviewed,
    upper(trim(filed_by, ' ')) AS filed_by,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
