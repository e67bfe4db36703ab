SELECT order_no, reasons FROM vetted_order WHERE len(reasons) > 0
