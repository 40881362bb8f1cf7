SELECT year(date)::INT AS year, sum(total_laid_off)::BIGINT AS sum_of_layoffs
FROM layoff_archive
GROUP BY ALL
ORDER BY sum_of_layoffs DESC NULLS LAST
