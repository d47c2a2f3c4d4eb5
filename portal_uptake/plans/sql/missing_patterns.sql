-- uses: patients_clean
WITH gaps AS (
    SELECT activated_flag, list_where(
        ['birth_year_bin', 'omb_race', 'omb_ethnicity', 'first_race', 'sex_assigned_at_birth'],
        [label = 'Missing' FOR label IN [birth_year_bin, omb_race, omb_ethnicity, first_race, sex_assigned_at_birth]]
    ) AS fields
    FROM patients_clean
)
SELECT if(len(fields) = 0, 'none', array_to_string(fields, ',')) AS missing_fields,
       len(fields)::INTEGER AS missing_count, count(*) AS patients,
       count(*) / (SELECT count(*) FROM gaps) AS patient_share, avg(activated_flag) AS activation_rate
FROM gaps
GROUP BY fields
