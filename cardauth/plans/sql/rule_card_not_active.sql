-- Transactions meeting a stored account with an inactive card.
SELECT log_partition, log_offset, account_id, 'CARD_NOT_ACTIVE' AS code
FROM context WHERE has_txn AND NOT prior.active_card
