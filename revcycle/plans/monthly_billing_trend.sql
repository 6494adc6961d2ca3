-- needs: claim_payment_summary
-- Reference SQL (DuckDB): money per billing month and payer.
SELECT CAST(date_trunc('month', claim_billing_date) AS DATE) AS billing_month, payer_name, count(*) AS bills,
       CAST(coalesce(sum(billed_amount), 0) AS DECIMAL(28,2)) AS billed,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(sum(outstanding_amount), 0) AS DECIMAL(29,2)) AS outstanding
FROM claim_payment_summary GROUP BY 1, 2
