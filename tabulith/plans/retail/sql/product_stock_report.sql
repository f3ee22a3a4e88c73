SELECT product_id, product_name, units_in_stock, units_on_order,
       (units_in_stock < units_on_order) IS TRUE AS is_short,
       (units_in_stock < units_on_order AND NOT discontinued) IS TRUE AS is_current_short
FROM product_stock
