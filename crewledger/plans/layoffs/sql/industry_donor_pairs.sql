WITH companies AS (
    SELECT lower(strip_accents(company)) AS name, min(company) AS company,
        count(*) FILTER (coalesce(industry, '') = '') AS missing_rows,
        count(DISTINCT lower(strip_accents(nullif(industry, '')))) AS choices
    FROM layoffs
    GROUP BY 1
), donors AS (
    SELECT lower(strip_accents(company)) AS name, min(industry) AS donor_industry,
        count(*) AS donor_rows
    FROM layoffs
    WHERE industry <> ''
    GROUP BY 1, lower(strip_accents(industry))
)
SELECT company, donor_industry, missing_rows, donor_rows,
    missing_rows * donor_rows AS pairs, choices
FROM companies JOIN donors USING (name)
WHERE missing_rows > 0
