-- uses: text_rules
WITH cells AS (
    SELECT 'patients_raw' AS table_name, column_name, text
    FROM patients_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        durable_key, portal_status, patient_birth_year_bin, smoking_status, omb_race, omb_ethnicity, first_race,
        sex_assigned_at_birth))
    UNION ALL
    SELECT 'encounters_raw', column_name, text
    FROM encounters_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        patient_durable_key, encounter_key, encounter_date))
), classed AS (
    SELECT *, CASE WHEN text IS NULL THEN 'null'
                   WHEN list_contains((SELECT markers FROM text_rules), text) THEN 'marker'
                   WHEN bare = '' THEN 'blank'
                   WHEN list_contains((SELECT placeholders FROM text_rules), lower(bare)) THEN 'placeholder'
                   ELSE 'filled' END AS class
    FROM (SELECT *, trim(text, (SELECT spaces FROM text_rules)) AS bare FROM cells)
)
SELECT table_name, column_name,
       count(*) FILTER (class = 'null') AS null_cells,
       count(*) FILTER (class = 'marker') AS marker_cells,
       count(*) FILTER (class = 'blank') AS blank_cells,
       count(*) FILTER (class = 'placeholder') AS placeholder_cells,
       count(*) FILTER (class = 'filled') AS filled_cells,
       count(*) FILTER (class = 'filled' AND bare <> text) AS padded_cells,
       count(DISTINCT bare) FILTER (class = 'filled') AS distinct_values
FROM (SELECT 'patients_raw' AS table_name, unnest(['durable_key', 'portal_status', 'patient_birth_year_bin',
             'smoking_status', 'omb_race', 'omb_ethnicity', 'first_race', 'sex_assigned_at_birth']) AS column_name
      UNION ALL
      SELECT 'encounters_raw', unnest(['patient_durable_key', 'encounter_key', 'encounter_date']))
LEFT JOIN classed USING (table_name, column_name)
GROUP BY ALL
