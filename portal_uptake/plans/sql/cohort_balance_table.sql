-- uses: master_labels
WITH shares AS (
    SELECT dimension, label, sum(activated_flag)::BIGINT AS activated,
           sum(1 - activated_flag)::BIGINT AS not_activated,
           activated / nullif(sum(activated) OVER (PARTITION BY dimension), 0) AS p,
           not_activated / nullif(sum(not_activated) OVER (PARTITION BY dimension), 0) AS q
    FROM master_labels
    WHERE dimension <> 'first_race'
    GROUP BY dimension, label
)
SELECT dimension, label, activated, not_activated, p AS activated_share, q AS not_activated_share,
       (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS standardized_difference
FROM shares
