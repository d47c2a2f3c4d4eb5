-- uses: group_rates
SELECT * REPLACE (position::BIGINT AS position)
FROM group_rates
WHERE dimension IN ('birth_year_bin', 'omb_race', 'smoking_group')
