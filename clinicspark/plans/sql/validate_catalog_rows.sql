-- form-rule violations of every drug and examination item
WITH d AS (
  SELECT 'drug' AS kind, drug_id AS row_key, [
    CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x{3000}]*') THEN 'name:required'
         WHEN length(name) > 100 THEN 'name:too_long' END,
    CASE WHEN specification IS NULL OR regexp_full_match(specification, '[\s\x{3000}]*') THEN 'specification:required'
         WHEN length(specification) > 100 THEN 'specification:too_long' END,
    CASE WHEN price IS NULL OR price = 0 THEN 'price:required' WHEN price < 0 THEN 'price:range' END,
    CASE WHEN usage IS NULL OR regexp_full_match(usage, '[\s\x{3000}]*') THEN 'usage:required'
         WHEN length(usage) > 50 THEN 'usage:too_long' END,
    CASE WHEN frequency IS NULL OR regexp_full_match(frequency, '[\s\x{3000}]*') THEN 'frequency:required'
         WHEN length(frequency) > 50 THEN 'frequency:too_long' END,
    CASE WHEN stock IS NULL OR stock = 0 THEN 'stock:required' WHEN stock < 0 THEN 'stock:range' END,
    CASE WHEN remark IS NOT NULL AND length(remark) > 200 THEN 'remark:too_long' END,
    CASE WHEN status IS NULL OR regexp_full_match(status, '[\s\x{3000}]*') THEN 'status:required'
         WHEN length(status) > 20 THEN 'status:too_long' END,
    CASE WHEN insurance_rate IS NULL OR insurance_rate = 0 THEN 'insurance_rate:required'
         WHEN insurance_rate < 0 OR insurance_rate > 1 THEN 'insurance_rate:range' END
  ] AS v FROM drug
), c AS (
  SELECT 'check_item' AS kind, item_id AS row_key, [
    CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x{3000}]*') THEN 'name:required'
         WHEN length(name) > 100 THEN 'name:too_long' END,
    CASE WHEN price IS NULL OR price = 0 THEN 'price:required' WHEN price < 0 THEN 'price:range' END,
    CASE WHEN department IS NULL OR regexp_full_match(department, '[\s\x{3000}]*') THEN 'department:required'
         WHEN length(department) > 50 THEN 'department:too_long' END,
    CASE WHEN insurance_rate IS NULL OR insurance_rate = 0 THEN 'insurance_rate:required'
         WHEN insurance_rate < 0 OR insurance_rate > 1 THEN 'insurance_rate:range' END
  ] AS v FROM check_item
)
SELECT kind, row_key, list_sort(list_filter(v, lambda x: x IS NOT NULL)) AS violations FROM d
UNION ALL
SELECT kind, row_key, list_sort(list_filter(v, lambda x: x IS NOT NULL)) FROM c
