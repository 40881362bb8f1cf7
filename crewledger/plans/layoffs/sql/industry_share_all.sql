WITH beside AS (
    SELECT company, industry, total_laid_off,
        (sum(total_laid_off) OVER (PARTITION BY lower(strip_accents(industry))))::BIGINT
            AS sum_layoff
    FROM layoff_archive
)
SELECT *,
    ((sign(total_laid_off) * sign(sum_layoff)
        * ((20000 * abs(total_laid_off::HUGEINT) + abs(sum_layoff))
            // (2 * abs(nullif(sum_layoff, 0))))
    )::DECIMAL(14, 0) * 0.01)::DECIMAL(14, 2) AS percentage
FROM beside
