-- uses: conform_columns, kept_rows
SELECT raw.* REPLACE (kept.patient_id AS patient_id)
FROM conform_columns AS raw JOIN kept_rows AS kept ON raw.source_order = kept.source_order
