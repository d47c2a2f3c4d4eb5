-- The null markers, placeholders and white space of extract text, as one row.
SELECT
    ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
     '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS markers,
    ['', 'na', 'n/a', 'null', 'none', 'unknown', '*unknown',
     'unspecified', '*unspecified', 'not applicable', '*not applicable'] AS placeholders,
    (
        SELECT string_agg(chr(code::INTEGER), '')
        FROM unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                    || [8232, 8233, 8239, 8287, 12288]) AS codes(code)
    ) AS spaces
