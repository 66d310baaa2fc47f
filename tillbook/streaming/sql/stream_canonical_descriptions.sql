-- Each product's leading description with its votes.
-- uses: description_votes
SELECT product_code, description AS canonical_description, votes, (sum(votes) OVER product)::BIGINT AS total_votes
FROM description_votes
WINDOW product AS (PARTITION BY product_code)
QUALIFY row_number() OVER (product ORDER BY votes DESC, description) = 1
