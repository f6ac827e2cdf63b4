-- One row per distinct update that carries a record, and category column.
SELECT DISTINCT update_id, changed_at, feature, category
FROM subscriber_updates UNPIVOT INCLUDE NULLS (category FOR feature IN (
    gender, partner, dependents, phone_service, multiple_lines, internet_service,
    online_security, online_backup, device_protection, tech_support, streaming_tv,
    streaming_movies, contract, paperless_billing, payment_method
))
WHERE change_kind <> 'delete'
