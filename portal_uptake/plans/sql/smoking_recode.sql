-- uses: recode_smoking
SELECT smoking_text, smoking_group, count(*) AS row_count FROM recode_smoking GROUP BY ALL
