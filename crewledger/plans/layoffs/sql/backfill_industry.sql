WITH offered AS (
    SELECT *, CASE WHEN company IS NOT NULL AND coalesce(industry, '') = ''
        THEN min(nullif(industry, '')) OVER (PARTITION BY lower(strip_accents(company)))
    END AS donated
    FROM layoffs
)
SELECT * EXCLUDE (donated) REPLACE (coalesce(nullif(industry, ''), donated) AS industry),
    donated IS NOT NULL AS filled
FROM offered
