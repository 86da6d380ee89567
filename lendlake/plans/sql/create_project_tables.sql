SELECT *
FROM (VALUES ('credit_strict', 13, 0),
             ('credit_lenient', 13, (SELECT count(*) FROM credit_records)),
             ('staging', 3, (SELECT count(*) FROM card_staging)),
             ('analytical', 10, (SELECT count(*) FROM card_transactions)),
             ('dq_metrics', 5, 0),
             ('pii_classification', 4, 0)) created(table_name, column_count, row_count)
