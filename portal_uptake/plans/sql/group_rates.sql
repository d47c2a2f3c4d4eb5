-- The ranked summary of every demographic dimension.
-- uses: patient_labels
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY activation_rate DESC, label)::INTEGER AS position
FROM (
    SELECT dimension, label, count(patient_id) AS n, sum(activated_flag)::DOUBLE / count(*) AS activation_rate
    FROM patient_labels GROUP BY ALL
)
