-- Reference SQL (DuckDB): raw payer spellings and the payer name they fold into.
SELECT upper(trim(raw_value, ' ')) AS payer_name, raw_value, count(*) AS raw_rows FROM (
  SELECT CASE WHEN trim(insurance_provider, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE insurance_provider END AS raw_value
  FROM claims_and_billing
) WHERE raw_value IS NOT NULL GROUP BY 1, 2
