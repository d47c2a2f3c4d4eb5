-- Each patient's version that no later one replaces.
-- uses: patient_versions
SELECT * EXCLUDE (since, until) FROM patient_versions WHERE until = 'infinity'
