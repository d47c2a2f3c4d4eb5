-- uses: patients_clean
SELECT field, label, count(*) AS patients, row_number() OVER (PARTITION BY field ORDER BY label)::INTEGER AS position
FROM patients_clean UNPIVOT (label FOR field IN (
    portal_status, birth_year_bin, smoking_group, omb_race, omb_ethnicity, first_race, sex_assigned_at_birth))
GROUP BY field, label
