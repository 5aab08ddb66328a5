-- Each scored message with its typed fields and the reason, if any, why it can't be stored.
WITH messages AS (FROM scored_messages)
SELECT *, coalesce(
    unreadable,
    CASE WHEN list_has_any(mistyped, scored_fields) THEN 'bad_type'
         WHEN NOT list_has_all(names, scored_fields) THEN 'missing_key' END,
    {{first_broken_rule}},
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM bank_customers) THEN 'unknown_customer' END
) AS reason
FROM ({{typed_payloads}})
