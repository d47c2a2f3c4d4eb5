-- The texts in date_texts that name a real date and time, with their format.
-- uses: date_texts, date_shapes
WITH numbers AS (
    SELECT *, regexp_extract_all(regexp_replace(date_text, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'), '\d+') AS n
    FROM date_texts JOIN date_shapes ON regexp_full_match(date_text, shape)
), parts AS (
    SELECT date_text, date_format, n[year_at]::INTEGER AS year,
           try(make_date(n[year_at]::INTEGER, n[month_at]::INTEGER, n[day_at]::INTEGER)) AS day,
           coalesce(n[4]::BIGINT, 0) AS hour, coalesce(n[5]::BIGINT, 0) AS minute,
           coalesce(n[6]::BIGINT, 0) AS second, coalesce(rpad(n[7], 6, '0')::BIGINT, 0) AS micros
    FROM numbers
)
SELECT date_text, date_format,
       day + to_microseconds(((hour * 60 + minute) * 60 + second) * 1000000 + micros) AS meaning
FROM parts
WHERE day IS NOT NULL AND year > 0 AND hour < 24 AND minute < 60 AND second < 60
