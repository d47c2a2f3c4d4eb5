-- uses: patients_clean, clean_encounters
WITH visits AS (
    SELECT DISTINCT patient_id, birth_year_bin, activated_flag, date_trunc('month', enc_date) AS visit_month
    FROM clean_encounters JOIN patients_clean USING (patient_id)
)
SELECT month_start::DATE AS report_month, birth_year_bin, count(DISTINCT patient_id) AS panel_patients,
       count(DISTINCT patient_id) FILTER (visit_month = month_start) AS seen_patients,
       count(DISTINCT patient_id) FILTER (activated_flag = 1) AS activated,
       activated / panel_patients AS activation_rate
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS months(month_start)
JOIN visits ON visit_month BETWEEN month_start - INTERVAL 11 MONTH AND month_start
GROUP BY month_start, birth_year_bin
