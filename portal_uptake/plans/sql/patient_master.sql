-- uses: attach_encounters, count_groups
SELECT * EXCLUDE (lowest, highest) REPLACE (coalesce(encounter_count, 0) AS encounter_count)
FROM attach_encounters JOIN count_groups ON coalesce(encounter_count, 0) BETWEEN lowest AND highest
