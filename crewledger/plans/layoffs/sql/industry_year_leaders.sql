WITH sums AS (
    SELECT lower(strip_accents(industry)) AS sector, year(date)::INT AS year,
        min(industry) AS spelling, min(company) AS company,
        sum(total_laid_off)::BIGINT AS sum_layoff
    FROM layoff_archive
    WHERE COLUMNS(['company', 'industry', 'date', 'total_laid_off']) IS NOT NULL
    GROUP BY sector, year, lower(strip_accents(company))
), ranked AS (
    SELECT min(spelling) OVER peers AS industry, year, company, sum_layoff,
        dense_rank() OVER (peers ORDER BY sum_layoff DESC) AS year_rank,
        sum(sum_layoff) OVER peers AS total
    FROM sums
    WINDOW peers AS (PARTITION BY sector, year)
)
SELECT * EXCLUDE (total),
    ((sign(sum_layoff) * sign(total)
        * ((20000 * abs(sum_layoff::HUGEINT) + abs(total)) // (2 * abs(nullif(total, 0))))
    )::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS percentage
FROM ranked
WHERE year_rank <= 3
