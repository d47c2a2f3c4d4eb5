-- Each step moves the patients of groups that are too small to a list with one label less.
-- uses: patient_master
WITH RECURSIVE steps AS (
    SELECT *, count(*) OVER (PARTITION BY labels) AS size
    FROM (SELECT [birth_year_bin, omb_race, smoking_group, sex_assigned_at_birth, omb_ethnicity,
                  encounter_count_group] AS labels, activated_flag
          FROM patient_master)
    UNION ALL
    SELECT array_pop_back(labels), activated_flag, count(*) OVER (PARTITION BY array_pop_back(labels))
    FROM steps WHERE size < 11 AND len(labels) > 0
)
SELECT labels[1] AS birth_year_bin, labels[2] AS omb_race, labels[3] AS smoking_group,
       labels[4] AS sex_assigned_at_birth, labels[5] AS omb_ethnicity, labels[6] AS encounter_count_group, activated_flag
FROM steps WHERE size >= 11
