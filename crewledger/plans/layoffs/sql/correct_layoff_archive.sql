WITH updated AS (
    SELECT * REPLACE (
        if(lower(strip_accents(industry)) LIKE '%crypto%', 'Crypto', industry) AS industry,
        if(total_laid_off < 0, NULL, total_laid_off) AS total_laid_off,
        if(lower(strip_accents(percentage_laid_off)) IN ('', 'n/a'), NULL, percentage_laid_off)
            AS percentage_laid_off)
    FROM layoff_archive
)
SELECT * FROM updated
WHERE (total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL)
    AND (lower(strip_accents(company)) = 'quelmarith works' AND date < '2018-01-01') IS NOT TRUE
