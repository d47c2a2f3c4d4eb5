-- uses: distinct_categories
WITH folded AS (
    SELECT *, translate(lower(nfc_normalize(label)), (SELECT spaces || chr(8203) FROM text_rules), '') AS family
    FROM distinct_categories
    WHERE field <> 'smoking_group'
)
SELECT field, label, patients, (sum(patients) OVER variants)::BIGINT AS family_patients,
       first_value(label) OVER (variants ORDER BY patients DESC, label) AS usual_label
FROM folded
WINDOW variants AS (PARTITION BY field, family)
QUALIFY count(*) OVER variants > 1
