-- uses: standardize_missing, conformed_encounters
WITH counts AS (
    SELECT 'patients' AS extract_name, count(*) AS rows_read, 8 AS columns_used,
           count(DISTINCT [patient_id]) AS distinct_ids, count(*) - count(patient_id) AS null_id_rows,
           count(DISTINCT [patient_id]) AS rows_kept
    FROM standardize_missing
    UNION ALL
    SELECT 'encounters', count(*), 3, count(DISTINCT [patient_id]), count(*) - count(patient_id), count(*)
    FROM conformed_encounters
)
SELECT *, rows_read - rows_kept AS duplicates_dropped FROM counts
