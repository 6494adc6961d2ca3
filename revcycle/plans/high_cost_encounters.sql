-- needs: stg_procedures
-- Reference SQL (DuckDB): the 50 encounters with the highest procedure cost.
WITH g AS (
  SELECT encounter_id, count(*) AS procedure_count, CAST(coalesce(sum(procedure_cost), 0) AS DECIMAL(28,2)) AS total_cost
  FROM stg_procedures WHERE encounter_id IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, encounter_id ASC) AS INTEGER) AS rank,
         encounter_id, procedure_count, total_cost FROM g
) WHERE rank <= 50
