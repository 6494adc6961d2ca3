-- needs: ar_ageing
-- Reference SQL (DuckDB): receivables per payer and ageing bucket, plus a grand total.
WITH rows_ AS (
  SELECT payer_name, false AS is_total, ageing_bucket, outstanding_amount FROM ar_ageing
  UNION ALL SELECT NULL, true, ageing_bucket, outstanding_amount FROM ar_ageing
), g AS (
  SELECT payer_name, is_total,
    CAST(coalesce(sum(outstanding_amount) FILTER (WHERE ageing_bucket = '0-30'), 0) AS DECIMAL(29,2)) AS a,
    CAST(coalesce(sum(outstanding_amount) FILTER (WHERE ageing_bucket = '31-60'), 0) AS DECIMAL(29,2)) AS b,
    CAST(coalesce(sum(outstanding_amount) FILTER (WHERE ageing_bucket = '61-90'), 0) AS DECIMAL(29,2)) AS c,
    CAST(coalesce(sum(outstanding_amount) FILTER (WHERE ageing_bucket = '90+'), 0) AS DECIMAL(29,2)) AS d,
    count(*) AS open_rows
  FROM rows_ GROUP BY 1, 2
)
SELECT payer_name, is_total, a AS amount_0_30, b AS amount_31_60, c AS amount_61_90, d AS amount_90_plus,
       CAST(a + b + c + d AS DECIMAL(29,2)) AS total_outstanding, open_rows
FROM g
