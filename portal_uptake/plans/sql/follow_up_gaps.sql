-- uses: patients_clean, clean_encounters
WITH visits AS (
    SELECT DISTINCT patient_id, enc_date::DATE AS visit_day
    FROM clean_encounters
    WHERE enc_date::DATE BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), steps AS (
    SELECT patient_id, visit_day - lag(visit_day) OVER (PARTITION BY patient_id ORDER BY visit_day) AS gap
    FROM visits
)
SELECT birth_year_bin, activated_flag, count(DISTINCT patient_id) AS patients, count(*) AS gaps,
       avg(gap) AS mean_days, list_sort(list(gap))[(count(*) + 1) // 2]::INTEGER AS median_days,
       avg((gap <= 30)::INTEGER) AS within_30_share
FROM steps JOIN patients_clean USING (patient_id)
WHERE gap IS NOT NULL
GROUP BY birth_year_bin, activated_flag
