SELECT *
FROM subscribers
WHERE customer_id NOT IN (SELECT customer_id FROM subscriber_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_kind, changed_at, received_at)
FROM deciding_updates
WHERE change_kind <> 'delete'
