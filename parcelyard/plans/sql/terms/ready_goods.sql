-- The goods lines of orders that are ready to export.
SELECT * FROM goods WHERE order_id IN (SELECT order_id FROM ready_orders)
