WITH erasures AS (SELECT * FROM distinct_requests WHERE request_type = 'ERASURE')
SELECT request_id,
       (SELECT count(*) FROM card_transactions t WHERE t.card_number = e.card_number) AS card_rows,
       (SELECT count(*) FROM credit_people p WHERE p.email = e.email) AS credit_rows,
       (SELECT count(*) FROM card_transactions ANTI JOIN erasures USING (card_number)) AS card_rows_left,
       (SELECT count(*) FROM credit_people ANTI JOIN erasures USING (email)) AS credit_rows_left
FROM erasures e
