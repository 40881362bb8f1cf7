WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(
            percentage_laid_off, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(percentage_laid_off AS DOUBLE) END AS fraction
    FROM layoffs
)
SELECT * EXCLUDE (fraction), CASE
    WHEN total_laid_off < 0 THEN 'negative_count'
    WHEN percentage_laid_off IS NOT NULL AND fraction IS NULL THEN 'unreadable_percentage'
    WHEN fraction NOT BETWEEN 0 AND 1 THEN 'percentage_out_of_range'
    WHEN (total_laid_off = 0) != (fraction = 0) THEN 'only_one_measure_is_zero' END AS problem
FROM parsed
WHERE problem IS NOT NULL
