SELECT *
FROM (VALUES ('staging', (SELECT count(*) FROM card_staging)),
             ('analytical', (SELECT count(*) FROM card_transactions))) layers(table_name, cnt)
