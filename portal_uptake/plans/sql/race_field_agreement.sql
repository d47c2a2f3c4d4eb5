-- uses: patients_clean
SELECT omb_race, first_race, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY omb_race) AS share_of_omb_race,
       avg(activated_flag) AS activation_rate,
       CASE WHEN omb_race = 'Missing' AND first_race = 'Missing' THEN 'both missing'
            WHEN omb_race = 'Missing' THEN 'omb missing'
            WHEN first_race = 'Missing' THEN 'first missing'
            WHEN lower(omb_race) = lower(first_race) THEN 'same'
            ELSE 'different' END AS agreement
FROM patients_clean
GROUP BY omb_race, first_race
