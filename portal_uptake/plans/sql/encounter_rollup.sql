-- uses: clean_encounters
SELECT patient_id, count(*) AS row_count, count(encounter_key) AS encounter_count,
       max(enc_date) AS last_encounter_date
FROM clean_encounters
WHERE patient_id IS NOT NULL
GROUP BY ALL
