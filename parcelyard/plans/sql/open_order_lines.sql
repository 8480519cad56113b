SELECT * FROM order_lines WHERE line_id IN (SELECT line_id FROM open_lines)
