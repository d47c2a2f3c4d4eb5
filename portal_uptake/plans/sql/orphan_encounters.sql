-- uses: patients_clean, encounter_rollup
WITH orphans AS (
    SELECT *, ltrim(regexp_replace(lower(patient_id), '\.0$', ''), '0') AS loose
    FROM encounter_rollup ANTI JOIN patients_clean USING (patient_id)
), listed AS (
    SELECT patient_id AS candidate, ltrim(regexp_replace(lower(patient_id), '\.0$', ''), '0') AS loose
    FROM patients_clean
)
SELECT patient_id, row_count, encounter_count, last_encounter_date, count(candidate) AS candidates,
       CASE WHEN count(candidate) = 1 THEN min(candidate) END AS likely_patient_id
FROM orphans LEFT JOIN listed ON nullif(orphans.loose, '') = listed.loose
GROUP BY ALL
