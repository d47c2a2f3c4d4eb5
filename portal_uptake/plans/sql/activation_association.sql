-- uses: master_labels
WITH observed AS (
    UNPIVOT (
        SELECT dimension, label, count(*) FILTER (activated_flag = 1) AS active,
               count(*) FILTER (activated_flag = 0) AS inactive
        FROM master_labels GROUP BY ALL
    ) ON active, inactive INTO NAME side VALUE found
), cells AS (
    SELECT *, sum(found) OVER (PARTITION BY dimension, label) * sum(found) OVER (PARTITION BY dimension, side)
              / sum(found) OVER (PARTITION BY dimension) AS expected
    FROM observed
)
SELECT dimension, sum(found)::BIGINT AS patients, count(DISTINCT label) AS label_count,
       label_count - 1 AS degrees_of_freedom,
       CASE WHEN label_count > 1 AND min(expected) > 0
            THEN sum(pow(found - expected, 2) / nullif(expected, 0)) END AS chi_square,
       sqrt(chi_square / patients) AS cramers_v, count(*) FILTER (expected < 5) AS sparse_cells
FROM cells
GROUP BY dimension
