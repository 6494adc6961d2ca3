-- needs: stg_encounters
-- Reference SQL (DuckDB): readmissions per department and visit type.
WITH g AS (
  SELECT department, visit_type, count(*) AS encounters, count(*) FILTER (WHERE is_readmitted) AS readmitted,
         count(*) FILTER (WHERE is_readmitted IS NULL) AS unknown
  FROM stg_encounters GROUP BY 1, 2
)
SELECT department, visit_type, encounters, readmitted, unknown,
       CAST(CAST((2 * readmitted * 10000 + encounters) // (2 * encounters) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(24,4)) AS readmission_rate
FROM g
