-- uses: patient_labels
WITH population AS (
    SELECT birth_year_bin AS age, count(*) AS weight, avg(activated_flag) AS usual FROM patients_clean GROUP BY ALL
), cells AS (
    SELECT dimension, label, age, count(*) AS size, sum(activated_flag) AS activated
    FROM patient_labels WHERE dimension <> 'birth_year_bin' GROUP BY ALL
)
SELECT dimension, label, sum(size)::BIGINT AS patients, sum(activated) / sum(size) AS crude_rate,
       sum(weight * activated / size) / sum(weight) AS standardized_rate,
       sum(weight) / (SELECT count(*) FROM patients_clean) AS weight_covered,
       sum(size * usual) AS expected_activated,
       sum(activated) / nullif(sum(size * usual), 0) AS observed_to_expected
FROM cells JOIN population USING (age)
GROUP BY dimension, label
