SELECT customer_id, sum(price)::BIGINT AS total_spent FROM items GROUP BY customer_id
