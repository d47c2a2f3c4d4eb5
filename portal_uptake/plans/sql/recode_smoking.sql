-- uses: standardize_missing
SELECT source_order, smoking_status AS smoking_text,
       CASE WHEN text = 'never' THEN 'Never'
            WHEN text = 'former' THEN 'Former'
            WHEN regexp_matches(text, 'every day|some days|heavy smoker|light smoker') THEN 'Current'
            WHEN contains(text, 'smoker') AND NOT regexp_matches(text, 'never smoker|former|passive')
                THEN 'Current'
            ELSE 'Passive / Not Assessed' END AS smoking_group
FROM (SELECT *, lower(smoking_status) AS text FROM standardize_missing)
