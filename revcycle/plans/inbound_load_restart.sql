-- needs: inbound_load
-- Reference SQL (DuckDB): an interrupted and resumed load reports what an uninterrupted one does.
SELECT table_name, status, rows_loaded FROM inbound_load
