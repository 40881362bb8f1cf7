SELECT regexp_replace(date, '[0-9]', '9', 'g') AS shape, count(*) AS reports, min(date) AS example
FROM layoffs
WHERE date IS NOT NULL AND NOT (
    regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND date NOT LIKE '%/0000'
    AND try_strptime(date, '%m/%d/%Y') IS NOT NULL)
GROUP BY shape
