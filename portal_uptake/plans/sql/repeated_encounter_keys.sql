-- uses: clean_encounters
SELECT encounter_key, count(*) AS row_count, min(source_order) AS first_source_order,
       count(DISTINCT patient_id) AS patient_ids, count(DISTINCT enc_date) AS dates,
       CASE WHEN patient_ids > 1 THEN 'several patients' WHEN dates > 1 THEN 'several dates' ELSE 'resent' END AS kind
FROM clean_encounters
WHERE encounter_key IS NOT NULL
GROUP BY encounter_key
HAVING count(*) > 1
