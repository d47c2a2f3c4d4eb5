-- uses: clean_encounters
SELECT source_order, enc_date FROM clean_encounters
