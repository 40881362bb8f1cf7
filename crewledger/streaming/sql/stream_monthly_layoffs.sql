WITH dated AS (
    SELECT total_laid_off,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND date NOT LIKE '%/0000'
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date
    FROM layoffs
)
SELECT
    strftime(date, '%Y-%m') AS month,
    count(*) AS reports,
    sum(total_laid_off)::BIGINT AS tot_off,
    (sum(tot_off) OVER (ORDER BY month))::BIGINT AS rol_total
FROM dated
WHERE date IS NOT NULL
GROUP BY month
