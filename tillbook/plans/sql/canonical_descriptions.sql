-- Each product's most frequent description.
-- uses: description_votes
SELECT product_code, first(description ORDER BY votes DESC, description) AS canonical_description
FROM description_votes
GROUP BY product_code
