-- Reference SQL (DuckDB): keys, versions, copies and ties of each raw table.
SELECT 'patients' AS table_name,
  (SELECT count(*) FROM patients) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END AS k FROM patients)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END AS k, patient_id, first_name, last_name, dob, age, gender, ethnicity, insurance_type, marital_status, address, city, state, zip, phone, email, registration_date, _source_file, _loaded_at FROM patients) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, first_name, last_name, dob, age, gender, ethnicity, insurance_type, marital_status, address, city, state, zip, phone, email, registration_date, _source_file, _loaded_at FROM patients)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE patient_id END AS k, patient_id, first_name, last_name, dob, age, gender, ethnicity, insurance_type, marital_status, address, city, state, zip, phone, email, registration_date, _source_file, _loaded_at FROM patients) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM patients y WHERE (CASE WHEN trim(y.patient_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.patient_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM patients WHERE patient_id IS NULL OR trim(patient_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
UNION ALL
SELECT 'providers' AS table_name,
  (SELECT count(*) FROM providers) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE provider_id END AS k FROM providers)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE provider_id END AS k, provider_id, name, department, specialty, npi, inhouse, location, years_experience, contact_info, email, _source_file, _loaded_at FROM providers) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM providers) - (SELECT count(*) FROM (SELECT DISTINCT provider_id, name, department, specialty, npi, inhouse, location, years_experience, contact_info, email, _source_file, _loaded_at FROM providers)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE provider_id END AS k, provider_id, name, department, specialty, npi, inhouse, location, years_experience, contact_info, email, _source_file, _loaded_at FROM providers) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM providers y WHERE (CASE WHEN trim(y.provider_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.provider_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM providers WHERE provider_id IS NULL OR trim(provider_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
UNION ALL
SELECT 'encounters' AS table_name,
  (SELECT count(*) FROM encounters) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS k FROM encounters)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS k, encounter_id, patient_id, provider_id, visit_date, visit_type, department, reason_for_visit, diagnosis_code, admission_type, discharge_date, length_of_stay, status, readmitted_flag, _source_file, _loaded_at FROM encounters) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT encounter_id, patient_id, provider_id, visit_date, visit_type, department, reason_for_visit, diagnosis_code, admission_type, discharge_date, length_of_stay, status, readmitted_flag, _source_file, _loaded_at FROM encounters)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE encounter_id END AS k, encounter_id, patient_id, provider_id, visit_date, visit_type, department, reason_for_visit, diagnosis_code, admission_type, discharge_date, length_of_stay, status, readmitted_flag, _source_file, _loaded_at FROM encounters) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM encounters y WHERE (CASE WHEN trim(y.encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.encounter_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM encounters WHERE encounter_id IS NULL OR trim(encounter_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
UNION ALL
SELECT 'diagnoses' AS table_name,
  (SELECT count(*) FROM diagnoses) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(diagnosis_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_id END AS k FROM diagnoses)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(diagnosis_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_id END AS k, diagnosis_id, encounter_id, diagnosis_code, diagnosis_description, primary_flag, chronic_flag, _source_file, _loaded_at FROM diagnoses) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM diagnoses) - (SELECT count(*) FROM (SELECT DISTINCT diagnosis_id, encounter_id, diagnosis_code, diagnosis_description, primary_flag, chronic_flag, _source_file, _loaded_at FROM diagnoses)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(diagnosis_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE diagnosis_id END AS k, diagnosis_id, encounter_id, diagnosis_code, diagnosis_description, primary_flag, chronic_flag, _source_file, _loaded_at FROM diagnoses) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM diagnoses y WHERE (CASE WHEN trim(y.diagnosis_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.diagnosis_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM diagnoses WHERE diagnosis_id IS NULL OR trim(diagnosis_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
UNION ALL
SELECT 'procedures' AS table_name,
  (SELECT count(*) FROM procedures) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(procedure_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_id END AS k FROM procedures)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(procedure_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_id END AS k, procedure_id, encounter_id, procedure_code, procedure_description, procedure_date, provider_id, procedure_cost, _source_file, _loaded_at FROM procedures) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM procedures) - (SELECT count(*) FROM (SELECT DISTINCT procedure_id, encounter_id, procedure_code, procedure_description, procedure_date, provider_id, procedure_cost, _source_file, _loaded_at FROM procedures)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(procedure_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE procedure_id END AS k, procedure_id, encounter_id, procedure_code, procedure_description, procedure_date, provider_id, procedure_cost, _source_file, _loaded_at FROM procedures) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM procedures y WHERE (CASE WHEN trim(y.procedure_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.procedure_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM procedures WHERE procedure_id IS NULL OR trim(procedure_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
UNION ALL
SELECT 'claims_and_billing' AS table_name,
  (SELECT count(*) FROM claims_and_billing) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS k FROM claims_and_billing)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS k, billing_id, patient_id, encounter_id, insurance_provider, payment_method, claim_id, claim_billing_date, billed_amount, paid_amount, claim_status, denial_reason, _source_file, _loaded_at FROM claims_and_billing) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM claims_and_billing) - (SELECT count(*) FROM (SELECT DISTINCT billing_id, patient_id, encounter_id, insurance_provider, payment_method, claim_id, claim_billing_date, billed_amount, paid_amount, claim_status, denial_reason, _source_file, _loaded_at FROM claims_and_billing)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE billing_id END AS k, billing_id, patient_id, encounter_id, insurance_provider, payment_method, claim_id, claim_billing_date, billed_amount, paid_amount, claim_status, denial_reason, _source_file, _loaded_at FROM claims_and_billing) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM claims_and_billing y WHERE (CASE WHEN trim(y.billing_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.billing_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM claims_and_billing WHERE billing_id IS NULL OR trim(billing_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
UNION ALL
SELECT 'denials' AS table_name,
  (SELECT count(*) FROM denials) AS row_count,
  (SELECT count(DISTINCT coalesce(k, chr(0) || 'null')) FROM (SELECT CASE WHEN trim(denial_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_id END AS k FROM denials)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT CASE WHEN trim(denial_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_id END AS k, claim_id, denial_id, denial_reason_code, denial_reason_description, denied_amount, denial_date, appeal_filed, appeal_status, appeal_resolution_date, final_outcome, _source_file, _loaded_at FROM denials) GROUP BY k HAVING count(*) >= 2)) AS versioned_keys,
  (SELECT count(*) FROM denials) - (SELECT count(*) FROM (SELECT DISTINCT claim_id, denial_id, denial_reason_code, denial_reason_description, denied_amount, denial_date, appeal_filed, appeal_status, appeal_resolution_date, final_outcome, _source_file, _loaded_at FROM denials)) AS copy_rows,
  (SELECT count(*) FROM (
     SELECT k FROM (SELECT DISTINCT CASE WHEN trim(denial_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE denial_id END AS k, claim_id, denial_id, denial_reason_code, denial_reason_description, denied_amount, denial_date, appeal_filed, appeal_status, appeal_resolution_date, final_outcome, _source_file, _loaded_at FROM denials) x
     WHERE _loaded_at = (SELECT max(_loaded_at) FROM denials y WHERE (CASE WHEN trim(y.denial_id, ' ') IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE y.denial_id END) IS NOT DISTINCT FROM x.k)
     GROUP BY k HAVING count(*) >= 2)) AS tied_keys,
  (SELECT count(*) FROM denials WHERE denial_id IS NULL OR trim(denial_id, ' ') IN ('', 'NULL', 'null', 'NaN')) AS null_key_rows
