-- An expression: the first null or length rule of the transaction table that a row breaks.
CASE
    WHEN event_id IS NULL THEN 'null:event_id'
    WHEN timestamp IS NULL THEN 'null:timestamp'
    WHEN customer_id IS NULL THEN 'null:customer_id'
    WHEN amount IS NULL THEN 'null:amount'
    WHEN currency IS NULL THEN 'null:currency'
    WHEN fraud_status IS NULL THEN 'null:fraud_status'
    WHEN length(event_id) > 255 THEN 'too_long:event_id'
    WHEN length(customer_id) > 255 THEN 'too_long:customer_id'
    WHEN length(currency) > 3 THEN 'too_long:currency'
    WHEN length(from_account) > 255 THEN 'too_long:from_account'
    WHEN length(to_account) > 255 THEN 'too_long:to_account'
    WHEN length(transaction_type) > 50 THEN 'too_long:transaction_type'
    WHEN length(device_id) > 255 THEN 'too_long:device_id'
    WHEN length(ip_address) > 45 THEN 'too_long:ip_address'
    WHEN length(authentication_method) > 50 THEN 'too_long:authentication_method'
    WHEN length(source_platform) > 50 THEN 'too_long:source_platform'
    WHEN length(fraud_status) > 20 THEN 'too_long:fraud_status'
END
