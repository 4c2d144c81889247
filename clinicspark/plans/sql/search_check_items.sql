-- examination items whose name contains 'ct' in any case
SELECT item_id, name, department, price, insurance_rate FROM check_item WHERE LOWER(name) LIKE '%ct%'
