SELECT min(company) AS company, sum(total_laid_off)::BIGINT AS sum_of_layoffs
FROM layoff_archive
GROUP BY lower(strip_accents(company))
ORDER BY sum_of_layoffs DESC NULLS LAST
