WITH monthly AS (
    SELECT lower(strip_accents(industry)) AS sector, date_trunc('month', date) AS first_day,
        min(industry) AS spelling, sum(total_laid_off)::BIGINT AS tot_off
    FROM layoff_archive
    WHERE industry IS NOT NULL AND date IS NOT NULL AND total_laid_off IS NOT NULL
    GROUP BY sector, first_day
)
SELECT
    min(spelling) OVER (PARTITION BY sector) AS industry,
    strftime(first_day, '%Y-%m') AS month,
    tot_off,
    (SELECT sum(e.tot_off) FROM monthly e
        WHERE e.sector = m.sector AND date_diff('month', e.first_day, m.first_day) BETWEEN 0 AND 2
    )::BIGINT AS three_month_total,
    (SELECT sum(e.tot_off) FROM monthly e
        WHERE e.sector = m.sector AND year(e.first_day) = year(m.first_day)
            AND e.first_day <= m.first_day
    )::BIGINT AS year_to_date
FROM monthly m
