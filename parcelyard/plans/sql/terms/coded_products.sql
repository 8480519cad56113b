-- Catalogue products with the brand and classification that the warehouse is given.
SELECT
    *,
    CASE WHEN brand NOT IN ('', '0') THEN brand ELSE 'House Brand' END AS brand_name,
    -- DuckDB has its own upper case for the sharp s.
    upper(replace(
        array_to_string(list_transform(string_split(brand_name, ' '), lambda word: word[1:3]), ''),
        'ß', 'SS'
    )) AS brand_code,
    coalesce(category, '') AS classification_name,
    upper(replace(split_part(classification_name, ' ', 1), 'ß', 'SS')) AS classification_code
FROM assemble_catalogue
