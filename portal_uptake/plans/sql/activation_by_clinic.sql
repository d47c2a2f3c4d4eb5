-- uses: patients_clean, conformed_encounters
WITH visits AS (
    SELECT patient_id, trim(clinic, (SELECT spaces FROM text_rules)) AS name, count(*) AS visits
    FROM conformed_encounters GROUP BY ALL
), usual AS (
    SELECT patient_id, first(name ORDER BY visits DESC, name) AS name
    FROM visits WHERE NOT list_contains((SELECT placeholders FROM text_rules), lower(name)) GROUP BY ALL
), attributed AS (
    SELECT coalesce(name, 'Missing') AS clinic, activated_flag,
           avg(activated_flag) OVER (PARTITION BY birth_year_bin) AS chance
    FROM patients_clean LEFT JOIN usual USING (patient_id)
)
SELECT clinic, count(*) AS patients, sum(activated_flag)::BIGINT AS activated, activated / patients AS activation_rate,
       sum(chance) AS expected_activated,
       (activated - expected_activated) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score,
       CASE WHEN z_score > 3 THEN 'above' WHEN z_score < -3 THEN 'below' ELSE 'as expected' END AS standing
FROM attributed
GROUP BY clinic
