-- uses: encounter_rollup
SELECT patient_id, last_encounter_date FROM encounter_rollup
