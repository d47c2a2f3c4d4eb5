-- uses: patients_clean
SELECT birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth,
       list_count([birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth])::INTEGER AS depth,
       count(*) AS patients, sum(activated_flag)::BIGINT AS activated, avg(activated_flag) AS activation_rate
FROM patients_clean
GROUP BY CUBE (birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth)
HAVING count(*) > 0
