-- How many lines give each product each description.
-- uses: unify_feeds, white_space
SELECT upper(replace(trim(product_code, blanks), 'ß', 'ss')) AS product_code,
       upper(replace(trim(description, blanks), 'ß', 'ss')) AS description,
       count(*) AS votes
FROM (SELECT *, (FROM white_space) AS blanks FROM unify_feeds)
WHERE product_code IS NOT NULL AND description IS NOT NULL
GROUP BY 1, 2
