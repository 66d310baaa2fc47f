-- The keys on which the winner depends on the priority source, and in which columns.
-- uses: winners_by_priority
SELECT invoice_no, product_code, invoice_date_utc,
       concat_ws(',', if(d.quantity IS DISTINCT FROM h.quantity, 'quantity', NULL),
                 if(d.unit_price IS DISTINCT FROM h.unit_price, 'unit_price', NULL),
                 if(d.customer_id IS DISTINCT FROM h.customer_id, 'customer_id', NULL),
                 if(d.country IS DISTINCT FROM h.country, 'country', NULL)) AS differing,
       d.quantity AS daily_quantity, h.quantity AS history_quantity,
       d.unit_price AS daily_price, h.unit_price AS history_price
FROM winners_by_priority AS d JOIN winners_by_priority AS h USING (invoice_no, product_code, invoice_date_utc)
WHERE d.source_dataset = 'data_csv' AND h.source_dataset = 'online_retail_ii' AND differing <> ''
