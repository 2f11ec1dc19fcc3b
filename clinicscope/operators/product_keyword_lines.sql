-- Sales lines whose product name contains 'dental' (case-insensitive, literal).
WITH e AS (SELECT * FROM enriched_sales)
SELECT sale_id, product_tk, product_name FROM e WHERE contains(lower(product_name), 'dental')
