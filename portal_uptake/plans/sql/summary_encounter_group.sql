-- uses: patient_master
SELECT *, row_number() OVER (ORDER BY activation_rate DESC, encounter_count_group)::INTEGER AS position
FROM (
    SELECT encounter_count_group, count(patient_id) AS n, sum(activated_flag)::DOUBLE / count(*) AS activation_rate
    FROM patient_master GROUP BY ALL
)
