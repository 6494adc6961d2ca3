-- Reference SQL (DuckDB): header of every delivered file against its table's column list.
WITH files AS (SELECT DISTINCT file_name FROM inbound_lines),
headers AS (SELECT file_name, min(line) AS found FROM inbound_lines WHERE line_no = 1 GROUP BY 1),
t AS (
  SELECT f.file_name, h.found, CASE
    WHEN f.file_name LIKE 'patients\_%' ESCAPE '\' THEN 'patients'
    WHEN f.file_name LIKE 'providers\_%' ESCAPE '\' THEN 'providers'
    WHEN f.file_name LIKE 'encounters\_%' ESCAPE '\' THEN 'encounters'
    WHEN f.file_name LIKE 'diagnoses\_%' ESCAPE '\' THEN 'diagnoses'
    WHEN f.file_name LIKE 'procedures\_%' ESCAPE '\' THEN 'procedures'
    WHEN f.file_name LIKE 'claims_and_billing\_%' ESCAPE '\' THEN 'claims_and_billing'
    WHEN f.file_name LIKE 'denials\_%' ESCAPE '\' THEN 'denials'
  END AS table_name
  FROM files f LEFT JOIN headers h ON f.file_name = h.file_name
)
SELECT file_name, table_name, found,
  coalesce(list_transform(list_transform(regexp_extract_all(',' || regexp_replace(found, '^\x{FEFF}', ''), ',( *"(?:[^"]|"")*" *|[^,]*)', 1),
      lambda f: CASE WHEN trim(f, ' ') IN ('', 'NULL', 'null', 'NaN')
                          OR (length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '"') AND ends_with(trim(f, ' '), '"')
                              AND replace(substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2), '""', '"') IN ('', 'NULL', 'null', 'NaN'))
                     THEN NULL
                     WHEN length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '"') AND ends_with(trim(f, ' '), '"')
                     THEN replace(substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2), '""', '"')
                     ELSE trim(f, ' ') END), lambda n: trim(n, ' ')) = CASE table_name
    WHEN 'patients' THEN ['patient_id', 'first_name', 'last_name', 'dob', 'age', 'gender', 'ethnicity', 'insurance_type', 'marital_status', 'address', 'city', 'state', 'zip', 'phone', 'email', 'registration_date']
    WHEN 'providers' THEN ['provider_id', 'name', 'department', 'specialty', 'npi', 'inhouse', 'location', 'years_experience', 'contact_info', 'email']
    WHEN 'encounters' THEN ['encounter_id', 'patient_id', 'provider_id', 'visit_date', 'visit_type', 'department', 'reason_for_visit', 'diagnosis_code', 'admission_type', 'discharge_date', 'length_of_stay', 'status', 'readmitted_flag']
    WHEN 'diagnoses' THEN ['diagnosis_id', 'encounter_id', 'diagnosis_code', 'diagnosis_description', 'primary_flag', 'chronic_flag']
    WHEN 'procedures' THEN ['procedure_id', 'encounter_id', 'procedure_code', 'procedure_description', 'procedure_date', 'provider_id', 'procedure_cost']
    WHEN 'claims_and_billing' THEN ['billing_id', 'patient_id', 'encounter_id', 'insurance_provider', 'payment_method', 'claim_id', 'claim_billing_date', 'billed_amount', 'paid_amount', 'claim_status', 'denial_reason']
    WHEN 'denials' THEN ['claim_id', 'denial_id', 'denial_reason_code', 'denial_reason_description', 'denied_amount', 'denial_date', 'appeal_filed', 'appeal_status', 'appeal_resolution_date', 'final_outcome']
  END, false) AS ok
FROM t
