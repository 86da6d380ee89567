SELECT role_name, route,
       if(role_name = 'ANALYST_ROLE', card_number[:6] || '******' || right(card_number, 4), '****MASKED****')
           AS card_number,
       count(*) AS transactions, sum(amount) AS amount_sum
FROM card_transactions, unnest(['ANALYST_ROLE', 'AUDITOR_ROLE']) r(role_name), unnest(['table', 'files', 'sql']) w(route)
GROUP BY 1, 2, 3
