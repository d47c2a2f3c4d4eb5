-- uses: cleaned_rows, clean_encounters, count_groups
WITH patients AS (
    SELECT coalesce(clean.patient_id, 'nan') AS patient_id,
           if(raw.portal_status IS NULL, 'nan', clean.portal_status) AS portal_status,
           if(raw.birth_year_bin IS NULL, 'nan', clean.birth_year_bin) AS birth_year_bin,
           clean.smoking_status, smoking_group,
           if(raw.omb_race IS NULL, 'nan', clean.omb_race) AS omb_race,
           if(raw.omb_ethnicity IS NULL, 'nan', clean.omb_ethnicity) AS omb_ethnicity,
           if(raw.first_race IS NULL, 'nan', clean.first_race) AS first_race,
           if(raw.sex_assigned_at_birth IS NULL, 'nan', clean.sex_assigned_at_birth) AS sex_assigned_at_birth,
           activated_flag
    FROM cleaned_rows AS clean JOIN conform_columns AS raw USING (source_order)
    QUALIFY source_order = min(source_order) OVER (PARTITION BY coalesce(clean.patient_id, 'nan'))
), totals AS (
    SELECT coalesce(patient_id, 'nan') AS patient_id, count(encounter_key) AS keys, max(enc_date) AS latest
    FROM clean_encounters GROUP BY 1
)
SELECT patients.*, coalesce(keys, 0) AS encounter_count, latest AS last_encounter_date, encounter_count_group
FROM patients
LEFT JOIN totals USING (patient_id)
JOIN count_groups ON coalesce(keys, 0) BETWEEN lowest AND highest
