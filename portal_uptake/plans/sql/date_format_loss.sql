-- uses: patient_master, clean_encounters
SELECT patient_id, last_encounter_date, max(lenient_date) AS recovered_date,
       count(lenient_date) FILTER (enc_date IS NULL) AS recovered_rows
FROM patient_master JOIN clean_encounters USING (patient_id)
GROUP BY patient_id, last_encounter_date
HAVING recovered_date IS DISTINCT FROM last_encounter_date
