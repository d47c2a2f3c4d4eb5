-- uses: activation_cube
WITH scaled AS (
    SELECT *, max(patients) OVER () AS everyone,
           patients::HUGEINT * max(activated) OVER () - activated::HUGEINT * max(patients) OVER () AS lack
    FROM activation_cube
)
SELECT * EXCLUDE (depth, everyone, lack), lack / everyone AS shortfall,
       rank() OVER (ORDER BY lack DESC)::INTEGER AS position
FROM scaled
WHERE depth IN (2, 3) AND lack > 0
QUALIFY position <= 25
