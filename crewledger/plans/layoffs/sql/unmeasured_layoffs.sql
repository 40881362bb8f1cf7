SELECT * FROM layoffs WHERE coalesce(total_laid_off::VARCHAR, percentage_laid_off) IS NULL
