SELECT p.product_name, w.warehouse_name, i.quantity_on_hand,
       i.reorder_threshold - i.quantity_on_hand AS shortage_amount
FROM (SELECT DISTINCT * FROM inventory) i JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
WHERE i.quantity_on_hand < i.reorder_threshold
ORDER BY shortage_amount DESC
