-- Every encounter row with its date in the extract's format, and in whichever format it fits.
-- uses: conformed_encounters, date_meanings
WITH fitted AS (
    SELECT * FROM conformed_encounters LEFT JOIN date_meanings USING (date_text)
), chosen AS (
    SELECT date_format FROM fitted WHERE date_text IS NOT NULL ORDER BY source_order LIMIT 1
)
SELECT source_order, patient_id, encounter_key, encounter_type, clinic, received_at, meaning AS lenient_date,
       CASE WHEN date_format = coalesce((SELECT date_format FROM chosen), date_format) THEN meaning END AS enc_date
FROM fitted
