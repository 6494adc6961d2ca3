-- needs: unbilled_encounters, stg_encounters
-- Reference SQL (DuckDB): unbilled completed encounters per department and age bucket.
WITH a AS (SELECT max(visit_date) AS as_of_date FROM stg_encounters)
SELECT u.department,
       CASE WHEN a.as_of_date - u.visit_date <= 30 THEN '0-30' WHEN a.as_of_date - u.visit_date <= 60 THEN '31-60'
            WHEN a.as_of_date - u.visit_date <= 90 THEN '61-90' ELSE '90+' END AS ageing_bucket,
       count(*) AS encounters, CAST(sum(u.procedure_count) AS BIGINT) AS procedures,
       CAST(coalesce(sum(u.procedure_cost), 0) AS DECIMAL(28,2)) AS procedure_cost
FROM unbilled_encounters u CROSS JOIN a
GROUP BY 1, 2
