SELECT production_order_number AS value, count(*)::BIGINT AS n_records FROM production_order
WHERE production_order_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
