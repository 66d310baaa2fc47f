-- The products with more than one description.
-- uses: description_votes
SELECT product_code, count(*) AS num_descripciones FROM description_votes GROUP BY product_code HAVING count(*) > 1
