-- Reference SQL (DuckDB) for stg_payments: newest version of each raw payment_id, typed.
WITH nulled AS (
  SELECT
    CASE WHEN trim(payment_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE payment_id END AS payment_id,
    CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS billing_id,
    CASE WHEN trim(payment_date, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE payment_date END AS payment_date,
    CASE WHEN trim(payment_amount, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE payment_amount END AS payment_amount,
    CASE WHEN trim(payment_source, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE payment_source END AS payment_source,
    _source_file, _loaded_at
  FROM payments
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, payment_id DESC NULLS LAST, billing_id DESC NULLS LAST, payment_date DESC NULLS LAST, payment_amount DESC NULLS LAST, payment_source DESC NULLS LAST) AS rn
  FROM nulled
)
SELECT
    trim(payment_id, ' ') AS payment_id,
    trim(billing_id, ' ') AS billing_id,
    CASE WHEN regexp_full_match(trim(payment_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(payment_date, ' '), '%d-%m-%Y') AS DATE) END AS payment_date,
    CASE WHEN regexp_full_match(trim(payment_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(payment_amount, ' ') AS DECIMAL(18,2)) END AS payment_amount,
    upper(trim(payment_source, ' ')) AS payment_source,
    _source_file, _loaded_at
FROM ranked
WHERE rn = 1
