-- needs: stg_patients
-- Reference SQL (DuckDB): patients linked through shared email, usable phone or
-- date of birth with names, followed transitively; cluster = smallest linked id.
WITH RECURSIVE p AS (
  SELECT * FROM stg_patients WHERE patient_id IS NOT NULL
), tokens AS (
  SELECT DISTINCT patient_id, token FROM (
    SELECT patient_id, 'email|' || email AS token FROM p WHERE email IS NOT NULL
    UNION ALL
    SELECT patient_id, 'phone|' || regexp_replace(phone, '[^0-9]', '', 'g') FROM p
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
      AND NOT regexp_full_match(regexp_replace(phone, '[^0-9]', '', 'g'), '0+|1+|2+|3+|4+|5+|6+|7+|8+|9+')
    UNION ALL
    SELECT patient_id, 'person|' || CAST(date_of_birth AS VARCHAR) || '|' || upper(trim(last_name, ' ')) || '|' || upper(trim(first_name, ' '))
    FROM p WHERE date_of_birth IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  )
), edges AS (
  SELECT DISTINCT a.patient_id AS src, b.patient_id AS dst FROM tokens a JOIN tokens b ON a.token = b.token
), reach(node, label) AS (
  SELECT DISTINCT patient_id, patient_id FROM p
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON r.node = e.src
), clusters AS (SELECT node AS patient_id, min(label) AS cluster_id FROM reach GROUP BY 1)
SELECT c.patient_id, c.cluster_id, count(*) OVER (PARTITION BY c.cluster_id) AS cluster_size FROM clusters c
