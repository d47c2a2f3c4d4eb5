-- The encounter extract with null markers as nulls, and the id both as written and trimmed.
-- uses: text_rules
WITH nulled AS (
    SELECT source_order, received_at,
           CASE WHEN NOT list_contains((SELECT markers FROM text_rules), COLUMNS('_key|_date|_type|clinic'))
                THEN COLUMNS('_key|_date|_type|clinic') END
    FROM encounters_raw
)
SELECT source_order, patient_durable_key AS raw_id,
       trim(patient_durable_key, (SELECT spaces FROM text_rules)) AS patient_id,
       encounter_key, encounter_date AS date_text, encounter_type, clinic, received_at
FROM nulled
