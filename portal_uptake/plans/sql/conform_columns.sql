-- uses: text_rules
SELECT source_order, CASE WHEN NOT list_contains((SELECT markers FROM text_rules), COLUMNS(* EXCLUDE source_order))
                          THEN COLUMNS(* EXCLUDE source_order) END
FROM (
    SELECT source_order, durable_key AS patient_id, portal_status, patient_birth_year_bin AS birth_year_bin,
           smoking_status, omb_race, omb_ethnicity, first_race, sex_assigned_at_birth
    FROM patients_raw
)
