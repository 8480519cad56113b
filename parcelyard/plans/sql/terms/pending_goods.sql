-- The goods lines of orders that are not dispatched yet.
SELECT * FROM goods WHERE order_id IN (SELECT order_id FROM open_lines WHERE NOT is_dispatched)
