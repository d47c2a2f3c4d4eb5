-- uses: patient_labels
WITH sizes AS (
    SELECT dimension, label, count(*) AS size, count(*) FILTER (lower(portal_status) <> 'missing') AS known
    FROM patient_labels GROUP BY ALL
), counts AS (
    SELECT dimension, label, lower(portal_status) AS status, count(*) AS found FROM patient_labels GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT status) FROM counts)) AS status FROM sizes
)
SELECT dimension, label, status, coalesce(found, 0) AS patients, patients / size AS share,
       CASE WHEN status <> 'missing' THEN patients / nullif(known, 0) END AS share_of_known
FROM grid LEFT JOIN counts USING (dimension, label, status)
