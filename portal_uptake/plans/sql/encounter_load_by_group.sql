-- uses: master_labels
SELECT dimension, label, activated_flag, count(*) AS patients,
       count(*) FILTER (encounter_count = 0) AS unseen_patients,
       sum(encounter_count)::BIGINT AS encounters, avg(encounter_count) AS mean_count,
       list_sort(list(encounter_count))[(count(*) + 1) // 2] AS median_count,
       list_sort(list(encounter_count))[(9 * count(*) + 9) // 10] AS p90_count,
       max(encounter_count) AS max_count
FROM master_labels
WHERE dimension NOT IN ('first_race', 'encounter_count_group')
GROUP BY dimension, label, activated_flag
