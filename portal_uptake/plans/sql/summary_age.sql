-- uses: group_rates
SELECT label AS birth_year_bin, n, activation_rate, position FROM group_rates WHERE dimension = 'birth_year_bin'
