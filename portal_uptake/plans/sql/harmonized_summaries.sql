-- uses: patient_labels, label_spelling_variants
SELECT dimension, coalesce(usual_label, patient_labels.label) AS label,
       count(DISTINCT patient_labels.label) AS spellings, count(*) AS patients, avg(activated_flag) AS activation_rate
FROM patient_labels
LEFT JOIN label_spelling_variants ON field = dimension AND label_spelling_variants.label = patient_labels.label
GROUP BY 1, 2
