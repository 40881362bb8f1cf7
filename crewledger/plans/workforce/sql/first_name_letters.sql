SELECT first_name,
    CASE WHEN first_name IS NOT NULL THEN coalesce(list_position(
        [lower(strip_accents(letter)) FOR letter IN string_split(first_name, '')], 'e'), 0)
    END AS e_position,
    translate(lower(first_name), 'a', '*') AS masked_name
FROM employee_demographics
