-- examination lines priced from the current catalogue
SELECT c.check_id, c.registration_id, i.name AS item_name, i.price, c.quantity, i.price * c.quantity AS subtotal,
       i.insurance_rate
FROM check_detail c JOIN check_item i ON i.item_id = c.item_id
