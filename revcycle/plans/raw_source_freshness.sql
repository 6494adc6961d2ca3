-- Reference SQL (DuckDB): size and load times of each raw table.
SELECT 'patients' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM patients
UNION ALL SELECT 'providers' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM providers
UNION ALL SELECT 'encounters' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM encounters
UNION ALL SELECT 'diagnoses' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM diagnoses
UNION ALL SELECT 'procedures' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM procedures
UNION ALL SELECT 'claims_and_billing' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM claims_and_billing
UNION ALL SELECT 'denials' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM denials
