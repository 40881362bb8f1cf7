SELECT 'industry' AS column_name, industry AS spelling, 'Crypto' AS label, count(*) AS reports
FROM layoffs
WHERE lower(strip_accents(industry)) LIKE '%crypto%' AND industry <> 'Crypto'
GROUP BY industry
UNION ALL
SELECT 'country', country, 'United States', count(*)
FROM layoffs
WHERE lower(strip_accents(country)) LIKE '%united%states%' AND country <> 'United States'
GROUP BY country
