-- drugs whose name contains 'vc' in any case
SELECT drug_id, name, specification, stock, price, insurance_rate FROM drug WHERE LOWER(name) LIKE '%vc%'
