-- Every raw patient row with the ten clean columns.
-- uses: standardize_missing, recode_smoking
SELECT patient_id, portal_status, birth_year_bin, smoking_group AS smoking_status, smoking_group, omb_race,
       omb_ethnicity, first_race, sex_assigned_at_birth,
       (lower(portal_status) = 'activated')::INTEGER AS activated_flag, source_order
FROM standardize_missing JOIN recode_smoking USING (source_order)
