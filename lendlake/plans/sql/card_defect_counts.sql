SELECT count(*) FILTER (coalesce(amount, 0) <= 0) AS negative_amounts,
       nullif(count(*), 0) - count(transaction_id) AS missing_tx_id,
       nullif(count(*), 0) - count(card_number) AS missing_card
FROM card_transactions
