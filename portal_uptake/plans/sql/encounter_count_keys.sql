-- uses: encounter_rollup
SELECT patient_id, encounter_count FROM encounter_rollup
