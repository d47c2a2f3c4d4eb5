-- The first cleaned row of each id.
-- uses: cleaned_rows
SELECT * FROM cleaned_rows QUALIFY source_order = min(source_order) OVER (PARTITION BY patient_id)
