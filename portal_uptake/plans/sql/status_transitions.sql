-- uses: patient_status_history
SELECT status AS from_status, to_status, count(*) AS moves, count(DISTINCT patient_id) AS patients,
       avg(valid_to::DATE - valid_from::DATE) AS mean_days
FROM (SELECT *, lead(status) OVER (PARTITION BY patient_id ORDER BY spell_no) AS to_status FROM patient_status_history)
WHERE to_status IS NOT NULL
GROUP BY ALL
