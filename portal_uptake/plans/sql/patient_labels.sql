-- Every patient once per demographic dimension.
-- uses: patients_clean
UNPIVOT (SELECT *, birth_year_bin AS age FROM patients_clean)
ON birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth
INTO NAME dimension VALUE label
