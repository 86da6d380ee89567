WITH RECURSIVE contacts AS (
    SELECT email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, count(*) AS records
    FROM credit_people
    WHERE email IS NOT NULL
    GROUP BY ALL),
links AS (
    SELECT DISTINCT a.email, b.email AS other
    FROM contacts a JOIN contacts b USING (digits)
    WHERE trim(digits, '0') <> ''),
reached(email, other) AS (
    SELECT email, email FROM contacts
    UNION
    SELECT reached.email, links.other FROM reached JOIN links ON links.email = reached.other)
SELECT email, customer_key, count(*) OVER w AS group_emails, (sum(records) OVER w)::BIGINT AS group_records
FROM (SELECT email, min(other) AS customer_key FROM reached GROUP BY email)
JOIN (SELECT email, sum(records) AS records FROM contacts GROUP BY email) USING (email)
WINDOW w AS (PARTITION BY customer_key)
