-- The update rows that have an id and a time, with the ten clean columns.
-- uses: text_rules
WITH trimmed AS (
    SELECT source_order, extracted_at,
           CASE WHEN NOT list_contains((SELECT markers FROM text_rules),
                                       COLUMNS(* EXCLUDE (source_order, extracted_at, notes)))
                THEN trim(COLUMNS(* EXCLUDE (source_order, extracted_at, notes)), (SELECT spaces FROM text_rules)) END
    FROM patient_updates
), labelled AS (
    SELECT source_order, extracted_at, durable_key,
           CASE WHEN NOT list_contains((SELECT placeholders FROM text_rules),
                                       lower(COLUMNS(* EXCLUDE (source_order, extracted_at, durable_key))))
                THEN COLUMNS(* EXCLUDE (source_order, extracted_at, durable_key)) ELSE 'Missing' END
    FROM trimmed
), grouped AS (
    SELECT *, CASE WHEN text = 'never' THEN 'Never'
                   WHEN text = 'former' THEN 'Former'
                   WHEN regexp_matches(text, 'every day|some days|heavy smoker|light smoker') THEN 'Current'
                   WHEN contains(text, 'smoker') AND NOT regexp_matches(text, 'never smoker|former|passive')
                       THEN 'Current'
                   ELSE 'Passive / Not Assessed' END AS smoking_group
    FROM (SELECT *, lower(smoking_status) AS text FROM labelled)
)
SELECT durable_key AS patient_id, portal_status, patient_birth_year_bin AS birth_year_bin,
       smoking_group AS smoking_status, smoking_group, omb_race, omb_ethnicity, first_race, sex_assigned_at_birth,
       (lower(portal_status) = 'activated')::INTEGER AS activated_flag, extracted_at, source_order
FROM grouped
WHERE durable_key IS NOT NULL AND extracted_at IS NOT NULL
