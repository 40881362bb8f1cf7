WITH ranked AS (
    SELECT min(company) AS company, sum(total_laid_off)::BIGINT AS sum_of_layoffs,
        rank() OVER (ORDER BY sum_of_layoffs DESC) AS company_rank,
        (sum(sum_of_layoffs) OVER (ORDER BY sum_of_layoffs DESC))::BIGINT AS running_total,
        sum(sum_of_layoffs) OVER () AS total
    FROM layoff_archive
    WHERE company IS NOT NULL AND total_laid_off IS NOT NULL
    GROUP BY lower(strip_accents(company))
)
SELECT * EXCLUDE (total),
    ((sign(running_total) * sign(total)
        * ((20000 * abs(running_total::HUGEINT) + abs(total)) // (2 * abs(nullif(total, 0))))
    )::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS running_percentage
FROM ranked
