-- Non-null count of every column of every source table.
WITH c AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INT) AS position
  FROM information_schema.columns
  WHERE table_name IN ('f_sales', 'd_customer', 'd_patient', 'd_product', 'd_user', 'd_clinic', 'd_practice',
                       'd_date', 'journals_a', 'journals_b')
),
n AS (
  SELECT 'f_sales' AS table_name, unnest(map_keys(m)) AS column_name, unnest(map_values(m)) AS non_null
  FROM (SELECT map(['sale_id','visit_id','practice_tk','clinic_tk','customer_tk','product_tk','user_tk','patient_tk','invoice_date_tk','unit_cost','fixed_cost','unit_sale','fixed_sale'],
                   [count(sale_id),count(visit_id),count(practice_tk),count(clinic_tk),count(customer_tk),count(product_tk),count(user_tk),count(patient_tk),count(invoice_date_tk),count(unit_cost),count(fixed_cost),count(unit_sale),count(fixed_sale)]) AS m FROM f_sales)
  UNION ALL SELECT 'd_customer', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['customer_tk','customer_id','name','active','created_tk','practice_tk','clinic_tk'],
                   [count(customer_tk),count(customer_id),count(name),count(active),count(created_tk),count(practice_tk),count(clinic_tk)]) AS m FROM d_customer)
  UNION ALL SELECT 'd_patient', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['patient_tk','patient_id'], [count(patient_tk),count(patient_id)]) AS m FROM d_patient)
  UNION ALL SELECT 'd_product', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['product_tk','product_name'], [count(product_tk),count(product_name)]) AS m FROM d_product)
  UNION ALL SELECT 'd_user', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['user_tk','user_name','clinician'], [count(user_tk),count(user_name),count(clinician)]) AS m FROM d_user)
  UNION ALL SELECT 'd_clinic', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['clinic_tk','clinic_name','practice_tk'], [count(clinic_tk),count(clinic_name),count(practice_tk)]) AS m FROM d_clinic)
  UNION ALL SELECT 'd_practice', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['practice_tk','practice_name'], [count(practice_tk),count(practice_name)]) AS m FROM d_practice)
  UNION ALL SELECT 'd_date', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['date_tk','date_field','year','month','month_desc','month_short_desc'],
                   [count(date_tk),count(date_field),count(year),count(month),count(month_desc),count(month_short_desc)]) AS m FROM d_date)
  UNION ALL SELECT 'journals_a', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['journal_line_id','journal_id','journal_number','journal_date','created_date_utc','reference','source_type','source_id','account_code','account_name','account_type','description','net_amount','gross_amount','tax_amount','tax_type','tracking_name'],
                   [count(journal_line_id),count(journal_id),count(journal_number),count(journal_date),count(created_date_utc),count(reference),count(source_type),count(source_id),count(account_code),count(account_name),count(account_type),count(description),count(net_amount),count(gross_amount),count(tax_amount),count(tax_type),count(tracking_name)]) AS m FROM journals_a)
  UNION ALL SELECT 'journals_b', unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['journal_id','journal_line_id','journal_date','journal_number','account_code','account_name','account_type','net_amount','tax_amount','gross_amount','description','source_type','source_id','created_date_utc','tax_type'],
                   [count(journal_id),count(journal_line_id),count(journal_date),count(journal_number),count(account_code),count(account_name),count(account_type),count(net_amount),count(tax_amount),count(gross_amount),count(description),count(source_type),count(source_id),count(created_date_utc),count(tax_type)]) AS m FROM journals_b)
)
SELECT c.table_name, c.column_name, c.position, n.non_null, n.non_null = 0 AS all_null
FROM c JOIN n USING (table_name, column_name)
