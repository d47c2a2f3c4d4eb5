-- uses: group_rates
SELECT label AS sex_assigned_at_birth, n, activation_rate, position
FROM group_rates
WHERE dimension = 'sex_assigned_at_birth'
