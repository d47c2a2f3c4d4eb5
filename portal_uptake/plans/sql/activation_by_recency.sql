-- uses: patient_master
SELECT CASE WHEN days IS NULL THEN 'no date' WHEN days < 0 THEN 'future' WHEN days <= 90 THEN '0-90'
            WHEN days <= 365 THEN '91-365' WHEN days <= 730 THEN '366-730' ELSE '731+' END AS recency,
       encounter_count_group, count(*) AS patients, sum(activated_flag)::BIGINT AS activated,
       avg(activated_flag) AS activation_rate
FROM (SELECT *, DATE '2024-12-31' - last_encounter_date::DATE AS days FROM patient_master)
GROUP BY ALL
