-- The encounter count groups with both of their ends.
SELECT * FROM (VALUES (0, 0, '0'), (1, 1, '1'), (2, 3, '2-3'), (4, 10, '4-10'), (11, 9223372036854775807, '11+'))
    AS bounds(lowest, highest, encounter_count_group)
