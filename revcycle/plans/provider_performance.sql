-- needs: stg_providers, stg_encounters, claim_financials
-- Reference SQL (DuckDB): provider scorecard; ratios computed exactly on integers.
WITH enc AS (
  SELECT provider_id, count(*) AS encounter_count,
         count(*) FILTER (WHERE is_readmitted) AS readmission_count
  FROM stg_encounters GROUP BY provider_id
), clm AS (
  SELECT e.provider_id, count(DISTINCT f.claim_id) AS claim_count,
         sum(f.billed_amount) AS total_billed, sum(f.paid_amount) AS total_paid,
         sum(f.outstanding_amount) AS total_outstanding,
         count(*) FILTER (WHERE f.is_denied) AS denied_claim_count
  FROM claim_financials f JOIN stg_encounters e ON f.encounter_id = e.encounter_id
  GROUP BY e.provider_id
), j AS (
  SELECT p.*, coalesce(enc.encounter_count, 0) AS ec, coalesce(enc.readmission_count, 0) AS rc,
         coalesce(clm.claim_count, 0) AS cc, coalesce(clm.denied_claim_count, 0) AS dc,
         clm.total_billed, clm.total_paid, clm.total_outstanding
  FROM stg_providers p
  LEFT JOIN enc ON p.provider_id = enc.provider_id
  LEFT JOIN clm ON p.provider_id = clm.provider_id
)
SELECT provider_id, provider_name, department, specialty, is_inhouse, location_state,
       years_experience, CAST(ec AS BIGINT) AS encounter_count, CAST(rc AS BIGINT) AS readmission_count,
       CASE WHEN ec = 0 THEN NULL ELSE CAST(CAST((2 * rc * 10000 + ec) // (2 * ec) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS readmission_rate,
       CAST(cc AS BIGINT) AS claim_count,
       CAST(coalesce(total_billed, 0) AS DECIMAL(28,2)) AS total_billed,
       CAST(coalesce(total_paid, 0) AS DECIMAL(28,2)) AS total_paid,
       CAST(coalesce(total_outstanding, 0) AS DECIMAL(29,2)) AS total_outstanding,
       CAST(dc AS BIGINT) AS denied_claim_count,
       CASE WHEN cc = 0 THEN NULL ELSE CAST(CAST((2 * dc * 10000 + cc) // (2 * cc) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) END AS denial_rate
FROM j
