-- The transfers between two different, named accounts.
SELECT *
FROM stored_txns
WHERE transaction_type = 'P2P_TRANSFER' AND from_account <> '' AND to_account <> '' AND from_account <> to_account
