-- uses: conform_columns
SELECT source_order,
       coalesce(nullif(lower(trim(portal_status, (SELECT spaces FROM text_rules))), ''), 'missing') AS status
FROM conform_columns
