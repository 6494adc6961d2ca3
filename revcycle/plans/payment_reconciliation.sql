-- needs: stg_payments, stg_claims_billing
-- Reference SQL (DuckDB): posted and recorded money per billing_id, id by id.
WITH ids AS (
  SELECT billing_id FROM stg_payments UNION SELECT billing_id FROM stg_claims_billing WHERE billing_id IS NOT NULL),
     sums AS (
  SELECT billing_id,
         (SELECT count(*) FROM stg_payments p WHERE p.billing_id IS NOT DISTINCT FROM i.billing_id) AS payments,
         CAST(coalesce((SELECT sum(payment_amount) FROM stg_payments p
                        WHERE p.billing_id IS NOT DISTINCT FROM i.billing_id), 0) AS DECIMAL(28,2)) AS posted,
         CAST(coalesce((SELECT sum(paid_amount) FROM stg_claims_billing c WHERE c.billing_id = i.billing_id), 0)
              AS DECIMAL(28,2)) AS recorded,
         (SELECT count(*) FROM stg_claims_billing c WHERE c.billing_id = i.billing_id) AS bills
  FROM ids i)
SELECT billing_id, payments, posted, recorded, CAST(posted - recorded AS DECIMAL(29,2)) AS difference,
       CASE WHEN bills = 0 THEN 'no_bill' WHEN posted = recorded THEN 'matched' WHEN payments = 0 THEN 'unposted'
            WHEN posted < recorded THEN 'short' ELSE 'over' END AS status
FROM sums
