-- uses: conformed_encounters
WITH RECURSIVE filed AS (
    SELECT DISTINCT patient_id, encounter_key
    FROM conformed_encounters
    WHERE patient_id IS NOT NULL AND encounter_key IS NOT NULL
), links AS (
    SELECT DISTINCT one.patient_id AS here, other.patient_id AS there
    FROM filed AS one JOIN filed AS other USING (encounter_key)
    WHERE one.patient_id <> other.patient_id
), reachable(patient_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reachable JOIN links ON patient_id = here WHERE origin < there
), members AS (
    SELECT patient_id, min(origin) AS family_id FROM reachable GROUP BY ALL
), families AS (
    SELECT family_id, count(DISTINCT patient_id) AS family_size, count(DISTINCT encounter_key) AS family_encounters
    FROM members JOIN filed USING (patient_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN families USING (family_id)
