SELECT message_id, update_id, u.product_id, price,
       (quantity > 0 AND amount > quantity * price * 1.01::DOUBLE) IS TRUE AS overcharged
FROM {{uploads}} u
JOIN {{changes}} c
  ON c.product_id = u.product_id
 AND changed_at <= received_at AND received_at < changed_at + INTERVAL 72 HOURS
WHERE NOT is_deleted AND price > 0
