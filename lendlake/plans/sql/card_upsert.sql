SELECT * FROM upserted_transactions
