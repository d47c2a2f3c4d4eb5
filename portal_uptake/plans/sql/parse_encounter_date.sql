-- uses: conformed_encounters, date_meanings
SELECT date_text, date_format, meaning AS enc_date, count(*) AS row_count
FROM conformed_encounters LEFT JOIN date_meanings USING (date_text)
GROUP BY ALL
