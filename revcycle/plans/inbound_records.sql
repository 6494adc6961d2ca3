-- needs: inbound_header_audit
-- Reference SQL (DuckDB): data lines of validly headed files split into fields.
SELECT l.file_name, a.table_name, l.line_no,
  list_transform(regexp_extract_all(',' || l.line, ',( *"(?:[^"]|"")*" *|[^,]*)', 1),
      lambda f: CASE WHEN trim(f, ' ') IN ('', 'NULL', 'null', 'NaN')
                          OR (length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '"') AND ends_with(trim(f, ' '), '"')
                              AND replace(substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2), '""', '"') IN ('', 'NULL', 'null', 'NaN'))
                     THEN NULL
                     WHEN length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '"') AND ends_with(trim(f, ' '), '"')
                     THEN replace(substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2), '""', '"')
                     ELSE trim(f, ' ') END) AS fields
FROM inbound_lines l JOIN inbound_header_audit a ON l.file_name = a.file_name
WHERE a.ok AND l.line_no > 1
