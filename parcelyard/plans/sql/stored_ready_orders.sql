SELECT * FROM ready_orders
