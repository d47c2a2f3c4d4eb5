-- Every text that might be a date.
SELECT DISTINCT encounter_date AS date_text FROM encounters_raw
