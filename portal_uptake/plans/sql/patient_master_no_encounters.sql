-- uses: patients_clean
SELECT * FROM patients_clean
