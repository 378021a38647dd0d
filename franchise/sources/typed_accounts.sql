-- Accounts with decoded names and parsed registration.
SELECT user_id, decode(user_name) AS user_name, user_editcount,
       strptime(nullif(user_registration, ''), '%Y%m%d%H%M%S') AS registration
FROM account
