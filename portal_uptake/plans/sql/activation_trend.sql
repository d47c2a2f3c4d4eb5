-- uses: patient_versions
WITH months AS (
    SELECT DISTINCT date_trunc('month', extracted_at) AS opens, opens + INTERVAL 1 MONTH AS closes
    FROM patient_versions
    WHERE extracted_at IS NOT NULL
), standings AS (
    SELECT opens, closing.*, coalesce(opening.activated_flag, 0) AS flag_before
    FROM months
    JOIN patient_versions AS closing ON closing.since < closes AND closing.until >= closes
    LEFT JOIN patient_versions AS opening
        ON opening.patient_id IS NOT DISTINCT FROM closing.patient_id
        AND opening.since < opens AND opening.until >= opens
)
SELECT opens::DATE AS report_month, dimension, label, count(*) AS patients,
       sum(activated_flag)::BIGINT AS activated, avg(activated_flag) AS activation_rate,
       count(*) FILTER (activated_flag > flag_before) AS gained,
       count(*) FILTER (activated_flag < flag_before) AS lost
FROM standings UNPIVOT (label FOR dimension IN (
    birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth))
GROUP BY ALL
