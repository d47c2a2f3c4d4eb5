-- uses: conform_columns, conformed_encounters
SELECT extract_name, raw_id, trim(raw_id, (SELECT spaces FROM text_rules)) AS patient_id, row_count
FROM (
    SELECT 'patients' AS extract_name, patient_id AS raw_id, count(*) AS row_count
    FROM conform_columns GROUP BY patient_id
    UNION ALL
    SELECT 'encounters', raw_id, count(*) FROM conformed_encounters GROUP BY raw_id
)
