-- uses: conform_columns
WITH trimmed AS (
    SELECT source_order, trim(COLUMNS(* EXCLUDE source_order), (SELECT spaces FROM text_rules))
    FROM conform_columns
)
SELECT source_order, patient_id,
       CASE WHEN NOT list_contains((SELECT placeholders FROM text_rules),
                                   lower(COLUMNS(* EXCLUDE (source_order, patient_id))))
            THEN COLUMNS(* EXCLUDE (source_order, patient_id)) ELSE 'Missing' END
FROM trimmed
