-- uses: patient_master
SELECT patient_id, portal_status, birth_year_bin, encounter_count, last_encounter_date,
       row_number() OVER (ORDER BY encounter_count DESC, last_encounter_date DESC, patient_id) AS priority
FROM patient_master
WHERE activated_flag = 0 AND last_encounter_date::DATE BETWEEN DATE '2024-12-31' - 364 AND DATE '2024-12-31'
