-- uses: group_rates
SELECT label AS smoking_group, n, activation_rate, position FROM group_rates WHERE dimension = 'smoking_group'
