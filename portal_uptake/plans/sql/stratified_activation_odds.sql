-- uses: master_labels
WITH members AS (
    SELECT dimension, label, age, visits, sum(activated_flag) AS a, sum(1 - activated_flag) AS b
    FROM master_labels
    WHERE dimension IN ('omb_race', 'omb_ethnicity', 'smoking_group', 'sex_assigned_at_birth')
    GROUP BY ALL
), cells AS (
    SELECT *, sum(a) OVER stratum - a AS c, sum(b) OVER stratum - b AS d, sum(a + b) OVER stratum AS t,
           sum(a) OVER (PARTITION BY dimension) AS all_a, sum(b) OVER (PARTITION BY dimension) AS all_b
    FROM members
    WINDOW stratum AS (PARTITION BY dimension, age, visits)
)
SELECT dimension, label, sum(a + b)::BIGINT AS patients, count(*) FILTER (c + d > 0) AS shared_strata,
       sum(a) * (all_b - sum(b)) / nullif(sum(b) * (all_a - sum(a)), 0) AS crude_odds_ratio,
       sum(a * d / t) / nullif(sum(b * c / t), 0) AS adjusted_odds_ratio
FROM cells
GROUP BY dimension, label, all_a, all_b
