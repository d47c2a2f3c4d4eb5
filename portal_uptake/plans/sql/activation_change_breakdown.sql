-- uses: patient_versions
WITH labels AS (
    UNPIVOT (SELECT *, extracted_at IS NULL AS is_old, until = 'infinity' AS is_new FROM patient_versions)
    ON birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth
    INTO NAME dimension VALUE label
), counted AS (
    SELECT dimension, label, count(*) FILTER (is_old) AS old_patients, count(*) FILTER (is_new) AS new_patients,
           avg(activated_flag) FILTER (is_old) AS old_rate, avg(activated_flag) FILTER (is_new) AS new_rate
    FROM labels WHERE is_old OR is_new GROUP BY dimension, label
), shares AS (
    SELECT *, old_patients / greatest(sum(old_patients) OVER (PARTITION BY dimension), 1) AS old_share,
           new_patients / sum(new_patients) OVER (PARTITION BY dimension) AS new_share
    FROM counted
)
SELECT * EXCLUDE (old_share, new_share), (new_share - old_share) * list_avg([old_rate, new_rate]) AS mix_effect,
       coalesce(new_rate - old_rate, 0) * (old_share + new_share) / 2 AS rate_effect
FROM shares
