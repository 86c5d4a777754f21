SELECT id, nullif(nullif(name, ''), '\N') AS name, nullif(nullif(phone_number, ''), '\N') AS phone_number,
    date_trunc('second', updated_at) AS updated_at
FROM customers
