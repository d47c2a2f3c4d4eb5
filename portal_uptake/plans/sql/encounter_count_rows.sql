-- uses: encounter_rollup
SELECT patient_id, row_count FROM encounter_rollup
