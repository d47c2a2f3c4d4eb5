-- uses: group_rates
SELECT label AS omb_ethnicity, n, activation_rate, position FROM group_rates WHERE dimension = 'omb_ethnicity'
