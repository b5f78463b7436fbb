SELECT order_id, customer_id, qty_ordered, batch_id, reasons FROM ({assessed_orders}) WHERE reasons <> ''
