-- needs: inbound_header_audit, inbound_records
-- Reference SQL (DuckDB): per table, in load order: skipped without files; failed at the
-- first table with a bad header or a record of the wrong width; not_run after it; else
-- loaded with every record appended.
WITH tables AS (
  SELECT * FROM (VALUES (1, 'patients', 16), (2, 'providers', 10), (3, 'encounters', 13), (4, 'diagnoses', 6),
    (5, 'procedures', 7), (6, 'claims_and_billing', 11), (7, 'denials', 10)) t(pos, table_name, width)
), per_table AS (
  SELECT t.pos, t.table_name,
         (SELECT count(*) FROM inbound_header_audit a WHERE a.table_name = t.table_name) AS files,
         (SELECT count(*) FROM inbound_header_audit a WHERE a.table_name = t.table_name AND NOT a.ok)
         + (SELECT count(*) FROM inbound_records r WHERE r.table_name = t.table_name AND len(r.fields) <> t.width) AS problems,
         (SELECT count(*) FROM inbound_records r WHERE r.table_name = t.table_name) AS records
  FROM tables t
), first_failure AS (SELECT min(pos) AS pos FROM per_table WHERE files > 0 AND problems > 0)
SELECT p.table_name, CAST(p.files AS BIGINT) AS files,
       CASE WHEN f.pos IS NOT NULL AND p.pos > f.pos THEN 'not_run'
            WHEN p.files = 0 THEN 'skipped'
            WHEN f.pos = p.pos THEN 'failed'
            ELSE 'loaded' END AS status,
       CAST(CASE WHEN (f.pos IS NULL OR p.pos < f.pos) AND p.files > 0 THEN p.records ELSE 0 END AS BIGINT) AS rows_loaded
FROM per_table p CROSS JOIN first_failure f
