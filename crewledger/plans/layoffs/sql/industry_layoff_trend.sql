WITH monthly AS (
    SELECT lower(strip_accents(industry)) AS sector, date_trunc('month', date) AS first_day,
        min(industry) AS spelling, sum(total_laid_off)::BIGINT AS tot_off
    FROM layoff_archive
    WHERE industry IS NOT NULL AND date IS NOT NULL AND total_laid_off IS NOT NULL
    GROUP BY sector, first_day
), numbered AS (
    SELECT *, date_diff('month', min(first_day) OVER (), first_day) AS x FROM monthly
), calendar AS (
    SELECT sector, min(spelling) AS industry, unnest(range((SELECT max(x) + 1 FROM numbered))) AS x
    FROM monthly
    GROUP BY sector
)
SELECT industry, count(*)::INT AS months,
    CASE WHEN months > 1 THEN regr_slope(coalesce(tot_off, 0), x) END AS slope,
    CASE WHEN months > 1 THEN regr_intercept(coalesce(tot_off, 0), x) END AS intercept,
    intercept + slope * months AS next_month_estimate
FROM calendar LEFT JOIN numbered USING (sector, x)
GROUP BY industry
