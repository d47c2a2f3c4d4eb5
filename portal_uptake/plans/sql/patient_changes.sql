-- uses: patient_versions
WITH cells AS (
    UNPIVOT (SELECT * REPLACE (activated_flag::VARCHAR AS activated_flag) FROM patient_versions)
    ON portal_status, birth_year_bin, smoking_group, omb_race, omb_ethnicity, first_race, sex_assigned_at_birth,
       activated_flag
    INTO NAME field VALUE text
)
SELECT patient_id, field, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'new patient' WHEN old_value = 'Missing' THEN 'filled'
            WHEN new_value = 'Missing' THEN 'lost' ELSE 'changed' END AS change_kind
FROM (SELECT patient_id, field, text AS new_value FROM cells WHERE until = 'infinity')
LEFT JOIN (SELECT patient_id, field, text AS old_value FROM cells WHERE extracted_at IS NULL) USING (patient_id, field)
WHERE patient_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
