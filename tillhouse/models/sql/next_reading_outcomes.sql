-- Every reading that has a next one, and whether that one falls in the week held out for testing.
-- uses: shelf_timelines
SELECT a.msg_partition, a.msg_offset, a.store_id, a.product_id, b.is_low AS next_is_low,
       b.last_updated > (SELECT max(last_updated) FROM shelf_timelines) - INTERVAL 7 DAYS AS is_test
FROM shelf_timelines a
JOIN shelf_timelines b ON a.store_id = b.store_id AND a.product_id = b.product_id AND b.place = a.place + 1
