-- uses: patient_versions
WITH patients AS (
    SELECT first(birth_year_bin ORDER BY since) AS birth_year_bin,
           greatest(min(since), TIMESTAMP '2022-01-01') AS entered_at,
           coalesce(min(since) FILTER (activated_flag = 1), 'infinity') AS activated_at
    FROM patient_versions WHERE patient_id IS NOT NULL GROUP BY patient_id
), waits AS (
    SELECT birth_year_bin, activated_at < TIMESTAMP '2025-01-01' AS activates,
           least(activated_at::DATE, DATE '2024-12-31') - entered_at::DATE AS waited
    FROM patients WHERE activated_at > entered_at AND entered_at < TIMESTAMP '2025-01-01'
), daily AS (
    SELECT birth_year_bin, day, count(*) AS waiting, count(*) FILTER (activates AND waited = day) AS activated
    FROM (SELECT DISTINCT birth_year_bin, waited AS day FROM waits) JOIN waits USING (birth_year_bin)
    WHERE waited >= day
    GROUP BY birth_year_bin, day
)
SELECT birth_year_bin, (day // 30 * 30)::INTEGER AS from_day, max(waiting) AS waiting, sum(activated)::BIGINT AS activated,
       1 - product(product(1 - activated / waiting)) OVER (PARTITION BY birth_year_bin ORDER BY from_day) AS activated_share
FROM daily
GROUP BY birth_year_bin, from_day
