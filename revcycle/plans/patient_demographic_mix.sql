-- needs: stg_patients
-- Reference SQL (DuckDB): patients by coverage, gender and age band.
SELECT insurance_type, gender,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age <= 34 THEN '18-34'
            WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       count(*) AS patients
FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY 1, 2, 3
