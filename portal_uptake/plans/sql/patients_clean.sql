-- uses: kept_rows
SELECT * EXCLUDE source_order FROM kept_rows
