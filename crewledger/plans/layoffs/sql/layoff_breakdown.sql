WITH labelled (dimension, spelling, total_laid_off) AS (
    SELECT 'industry', industry, total_laid_off FROM layoff_archive
    UNION ALL SELECT 'country', country, total_laid_off FROM layoff_archive
    UNION ALL SELECT 'stage', stage, total_laid_off FROM layoff_archive
)
SELECT dimension, min(spelling) AS label, count(*) AS reports,
    sum(total_laid_off)::BIGINT AS sum_of_layoffs, max(total_laid_off) AS largest_layoff
FROM labelled
GROUP BY dimension, lower(strip_accents(spelling))
