-- uses: standardize_missing
WITH cells AS (
    UNPIVOT (SELECT * FROM standardize_missing QUALIFY source_order = min(source_order) OVER (PARTITION BY patient_id))
    ON COLUMNS(* EXCLUDE (source_order, patient_id)) INTO NAME field_name VALUE text
), matches AS (
    SELECT field_name, text, arg_min(new_label, rule_id) AS new_label
    FROM (SELECT DISTINCT field_name, text FROM cells) JOIN recode_rules USING (field_name)
    WHERE new_label IS NOT NULL
      AND CASE match_kind WHEN 'equals' THEN lower(text) = lower(phrase)
                          WHEN 'contains' THEN contains(lower(text), lower(phrase)) END
      AND list_bool_or([contains(lower(text), lower(blocker)) FOR blocker IN blockers]) IS NOT TRUE
    GROUP BY ALL
), recoded AS (
    SELECT patient_id, field_name, coalesce(new_label, text) AS label
    FROM cells LEFT JOIN matches USING (field_name, text)
)
SELECT * FROM recoded PIVOT (min(label) FOR field_name IN (
    'portal_status', 'birth_year_bin', 'smoking_status', 'omb_race', 'omb_ethnicity', 'first_race',
    'sex_assigned_at_birth') GROUP BY patient_id)
