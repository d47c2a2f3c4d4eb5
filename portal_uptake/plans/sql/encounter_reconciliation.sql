-- uses: patients_clean, clean_encounters
WITH classed AS (
    SELECT clean_encounters.*,
           CASE WHEN patient_id IS NULL THEN 'null id'
                WHEN activated_flag IS NULL THEN 'orphan'
                WHEN encounter_key IS NULL THEN 'keyless'
                ELSE 'counted' END AS class
    FROM clean_encounters LEFT JOIN patients_clean USING (patient_id)
)
SELECT date_trunc('month', received_at)::DATE AS received_month, count(*) AS rows_read,
       count(*) FILTER (class = 'null id') AS null_id_rows,
       count(*) FILTER (class = 'orphan') AS orphan_rows,
       count(*) FILTER (class = 'keyless') AS keyless_rows,
       count(*) FILTER (class = 'counted') AS counted_rows,
       count(*) FILTER (enc_date IS NULL) AS undated_rows,
       count(*) FILTER (received_at::DATE - enc_date::DATE > 30) AS late_rows
FROM classed
GROUP BY ALL
