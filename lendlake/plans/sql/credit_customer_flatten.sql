SELECT txid, record_ts, name, dob, street_address, city, state, postalcode, phone, email_as_sent AS email,
       employment_status, annual_income
FROM credit_people
