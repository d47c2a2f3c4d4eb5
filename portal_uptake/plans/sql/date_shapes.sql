-- Each date format with its shape, the places of year, month and day among a text's numbers, and its name.
SELECT * FROM (VALUES
    ('\d{4}-\d\d?-\d\d?', 1, 2, 3, 'yyyy-M-d'),
    ('\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d(\.\d{1,6})?', 1, 2, 3, 'yyyy-M-d H:mm:ss'),
    ('\d{4}-\d\d?-\d\d?T\d\d?:\d\d:\d\d(\.\d{1,6})?', 1, 2, 3, 'yyyy-M-d''T''H:mm:ss'),
    ('\d\d?/\d\d?/\d{4}', 3, 1, 2, 'M/d/yyyy'),
    ('\d\d?/\d\d?/\d{4} \d\d?:\d\d', 3, 1, 2, 'M/d/yyyy H:mm'),
    ('\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d', 3, 1, 2, 'M/d/yyyy H:mm:ss'),
    ('\d{4}/\d\d?/\d\d?', 1, 2, 3, 'yyyy/M/d'),
    ('\d{8}', 1, 2, 3, 'yyyyMMdd')
) AS shapes(shape, year_at, month_at, day_at, date_format)
