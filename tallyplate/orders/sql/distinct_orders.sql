SELECT count(*) AS orders FROM order_heads
