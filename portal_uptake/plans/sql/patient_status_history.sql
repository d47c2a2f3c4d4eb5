-- uses: patient_versions
WITH marked AS (
    SELECT patient_id, lower(portal_status) AS status, activated_flag, since, until,
           status IS DISTINCT FROM lag(status) OVER (PARTITION BY patient_id ORDER BY since) AS begins
    FROM patient_versions
    WHERE patient_id IS NOT NULL
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY patient_id ORDER BY since)::INTEGER AS spell_no FROM marked
)
SELECT patient_id, spell_no, status, activated_flag, nullif(min(since), '-infinity') AS valid_from,
       nullif(max(until), 'infinity') AS valid_to, count(*) AS versions
FROM numbered
GROUP BY ALL
