-- uses: group_rates
WITH competing AS (
    SELECT * FROM group_rates JOIN (VALUES (0), (30)) AS sizes(min_n) ON n >= min_n
)
SELECT min_n, dimension, 'highest' AS extreme, label, n, activation_rate
FROM competing QUALIFY activation_rate = max(activation_rate) OVER (PARTITION BY min_n, dimension)
UNION ALL
SELECT min_n, dimension, 'lowest', label, n, activation_rate
FROM competing QUALIFY activation_rate = min(activation_rate) OVER (PARTITION BY min_n, dimension)
