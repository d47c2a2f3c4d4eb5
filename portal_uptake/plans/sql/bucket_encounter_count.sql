-- uses: patient_master
SELECT encounter_count, encounter_count_group, count(*) AS patients FROM patient_master GROUP BY ALL
