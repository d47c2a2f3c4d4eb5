-- uses: patient_master, orphan_encounters
WITH repaired AS (
    SELECT coalesce(likely_patient_id, patient_id) AS patient_id, count(DISTINCT encounter_key) AS repaired_count,
           max(lenient_date) AS repaired_date
    FROM clean_encounters LEFT JOIN orphan_encounters USING (patient_id)
    GROUP BY 1
)
SELECT patient_id, encounter_count, repaired_count, last_encounter_date, repaired_date
FROM patient_master JOIN repaired USING (patient_id)
WHERE encounter_count <> repaired_count OR last_encounter_date IS DISTINCT FROM repaired_date
