WITH years AS (
    SELECT lower(strip_accents(industry)) AS sector, year(date)::INT AS year,
        min(industry) AS spelling, sum(total_laid_off) AS total
    FROM layoff_archive
    WHERE industry IS NOT NULL AND date IS NOT NULL AND total_laid_off IS NOT NULL
    GROUP BY sector, year
)
SELECT min(this.spelling) OVER (PARTITION BY this.sector) AS industry, this.year,
    this.total::BIGINT AS sum_layoff, previous.total::BIGINT AS year_before,
    ((sign(this.total - previous.total) * sign(previous.total)
        * ((20000 * abs(this.total - previous.total) + abs(previous.total))
            // (2 * abs(nullif(previous.total, 0))))
    )::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS change_percentage
FROM years AS this
LEFT JOIN years AS previous ON previous.sector = this.sector AND previous.year = this.year - 1
