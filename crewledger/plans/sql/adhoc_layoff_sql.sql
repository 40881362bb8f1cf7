SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(company))) AS company_reports
FROM layoffs
WHERE lower(strip_accents(country)) LIKE '%united%states%'
    AND (lower(strip_accents(industry)) LIKE '%crypto%'
        OR lower(strip_accents(company)) LIKE '%cafe'
        OR lower(strip_accents(company)) = 'quelmarith works')
