-- Each sold code with all the codes that common descriptions connect it to.
-- uses: clean_feed_lines, white_space
WITH RECURSIVE uses AS (
    SELECT DISTINCT product_code, nullif(upper(replace(trim(description, blanks), 'ß', 'ss')), '') AS name
    FROM (SELECT *, (FROM white_space) AS blanks FROM clean_feed_lines)
    WHERE quantity > 0 AND product_code <> ''
), reached AS (
    SELECT product_code, product_code AS relative FROM uses
    UNION
    SELECT reached.product_code, b.product_code
    FROM reached JOIN uses AS a ON a.product_code = reached.relative JOIN uses AS b ON b.name = a.name
)
SELECT product_code, min(relative) AS family_code, count(*) AS family_size FROM reached GROUP BY product_code
