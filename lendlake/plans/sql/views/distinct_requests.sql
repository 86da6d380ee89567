SELECT DISTINCT request_id, request_type, nullif(card_number, '') AS card_number,
       nullif(lower(trim(email, ' ')), '') AS email
FROM privacy_requests
