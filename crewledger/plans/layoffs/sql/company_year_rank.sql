SELECT min(company) AS company, year(date)::INT AS year, sum(total_laid_off)::BIGINT AS sum_layoff,
    dense_rank() OVER (PARTITION BY year ORDER BY sum_layoff DESC NULLS LAST) AS year_rank
FROM layoff_archive
GROUP BY lower(strip_accents(company)), year
