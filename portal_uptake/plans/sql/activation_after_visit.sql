-- uses: patient_versions, clean_encounters
WITH patients AS (
    SELECT patient_id, min(since)::DATE AS known_from,
           coalesce(min(since) FILTER (activated_flag = 1), 'infinity')::DATE AS activated_on
    FROM patient_versions GROUP BY patient_id
), visits AS (
    SELECT DISTINCT patient_id, enc_date::DATE AS day,
           CASE WHEN NOT list_contains((SELECT placeholders FROM text_rules), lower(kind)) THEN kind
                ELSE 'Missing' END AS encounter_type
    FROM (SELECT *, trim(encounter_type, (SELECT spaces FROM text_rules)) AS kind FROM clean_encounters)
    WHERE enc_date::DATE BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' - 30
)
SELECT encounter_type, count(*) AS visits, count(*) FILTER (activated_on <= day + 30) AS followed_by_activation,
       followed_by_activation / count(*) AS activation_share
FROM visits JOIN patients USING (patient_id)
WHERE day BETWEEN known_from AND activated_on
GROUP BY encounter_type
