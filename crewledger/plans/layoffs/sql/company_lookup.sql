SELECT * FROM layoffs WHERE lower(strip_accents(company)) = 'quelmarith works'
