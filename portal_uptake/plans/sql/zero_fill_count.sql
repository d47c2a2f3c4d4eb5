-- uses: patient_master
SELECT patient_id, encounter_count FROM patient_master
