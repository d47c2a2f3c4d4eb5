-- uses: clean_encounters, patient_versions
SELECT source_order, visit.patient_id, enc_date, portal_status, activated_flag, extracted_at AS version_at
FROM clean_encounters AS visit
ASOF LEFT JOIN patient_versions AS known ON visit.patient_id = known.patient_id AND enc_date >= since
