-- uses: cleaned_rows, patient_labels
WITH histories AS (
    SELECT patient_id AS id, list(activated_flag ORDER BY source_order) AS flags FROM cleaned_rows GROUP BY ALL
)
SELECT dimension, label, count(*) AS patients, count(*) FILTER (len(flags) > 1) AS repeated_patients,
       avg(flags[1]) AS rate_first, avg(flags[-1]) AS rate_last,
       avg(list_max(flags)) AS rate_any, avg(list_min(flags)) AS rate_all
FROM patient_labels JOIN histories ON patient_id IS NOT DISTINCT FROM id
GROUP BY ALL
