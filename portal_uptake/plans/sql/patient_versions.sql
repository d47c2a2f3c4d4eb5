-- Each patient's base row and first update per time, with the time from which and until which it holds.
-- uses: patients_clean, cleaned_updates
WITH versions AS (
    SELECT *, NULL::TIMESTAMP AS extracted_at FROM patients_clean
    UNION ALL
    SELECT * EXCLUDE source_order FROM cleaned_updates
    QUALIFY source_order = min(source_order) OVER (PARTITION BY patient_id, extracted_at)
)
SELECT *, coalesce(extracted_at, '-infinity') AS since,
       coalesce(lead(extracted_at) OVER (PARTITION BY patient_id ORDER BY since), 'infinity') AS until
FROM versions
