-- Every patient of the master once per characteristic.
-- uses: patient_master
UNPIVOT (SELECT *, birth_year_bin AS age, encounter_count_group AS visits FROM patient_master)
ON birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth, first_race, encounter_count_group
INTO NAME dimension VALUE label
