-- needs: stg_claims_billing, stg_denials, claim_financials
-- Reference SQL (DuckDB): claims whose wide-table rows exceed their bills, counted on the built table.
WITH b AS (SELECT claim_id, count(*) AS bills FROM stg_claims_billing WHERE claim_id IS NOT NULL GROUP BY 1),
     d AS (SELECT claim_id, count(*) AS denials FROM stg_denials WHERE claim_id IS NOT NULL GROUP BY 1),
     f AS (SELECT claim_id, count(*) AS financial_rows FROM claim_financials WHERE claim_id IS NOT NULL GROUP BY 1)
SELECT b.claim_id, b.bills, CAST(coalesce(d.denials, 0) AS BIGINT) AS denials, f.financial_rows
FROM b JOIN f ON b.claim_id = f.claim_id LEFT JOIN d ON b.claim_id = d.claim_id
WHERE f.financial_rows > b.bills
