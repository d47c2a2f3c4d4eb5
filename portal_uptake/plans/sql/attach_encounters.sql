-- uses: patients_clean, encounter_rollup
SELECT * EXCLUDE row_count FROM patients_clean LEFT JOIN encounter_rollup USING (patient_id)
