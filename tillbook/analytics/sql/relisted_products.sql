-- The pairs of products whose names share at least four fifths of their words.
-- uses: white_space
WITH pieces AS (
    SELECT DISTINCT product_code,
           unnest(regexp_split_to_array(upper(replace(canonical_name, 'ß', 'ss')), '[' || blanks || ']')) AS word
    FROM (SELECT *, (FROM white_space) AS blanks FROM dw_products)
), words AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS size FROM pieces WHERE word <> ''
)
SELECT a.product_code AS code_a, b.product_code AS code_b, count(*)::INT AS shared_words,
       (a.size + b.size - count(*))::INT AS all_words
FROM words AS a JOIN words AS b ON a.word = b.word AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.size, b.size
HAVING 5 * shared_words >= 4 * all_words
