-- uses: group_rates
SELECT label AS omb_race, n, activation_rate, position FROM group_rates WHERE dimension = 'omb_race'
