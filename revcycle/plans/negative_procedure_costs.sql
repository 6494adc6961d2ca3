-- needs: stg_procedures
-- Reference SQL (DuckDB): procedures with a cost below zero.
SELECT procedure_id, encounter_id, procedure_code, procedure_cost FROM stg_procedures WHERE procedure_cost < 0
