-- uses: normalize_status
SELECT status, (status = 'activated')::INTEGER AS activated_flag, count(*) AS row_count
FROM normalize_status
GROUP BY ALL
