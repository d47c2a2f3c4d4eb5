-- uses: patient_labels
WITH rates AS (
    SELECT dimension, label, count(*) AS n, avg(activated_flag) AS p, 1.96::DOUBLE AS z
    FROM patient_labels GROUP BY dimension, label
), intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM rates
)
SELECT dimension, label, n AS patients, p AS activation_rate,
       if(p = 0, 0, centre - margin) AS rate_low, if(p = 1, 1, centre + margin) AS rate_high,
       first_value(label) OVER by_size AS reference_label,
       p - first_value(p) OVER by_size AS rate_difference,
       p / nullif(first_value(p) OVER by_size, 0) AS rate_ratio
FROM intervals
WINDOW by_size AS (PARTITION BY dimension ORDER BY n DESC, label)
