SELECT *
FROM layoff_archive
WHERE regexp_full_match(percentage_laid_off, ' *[0-9.eE+-]+ *')
    AND try_cast(percentage_laid_off AS DECIMAL(38, 30)) = 1
