SELECT max(transaction_ts) AS latest_tx_ts FROM card_transactions
