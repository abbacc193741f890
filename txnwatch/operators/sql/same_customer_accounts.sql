-- Pairs of accounts whose holders' names differ by few characters.
WITH p AS (SELECT account_id, lower(strip_accents(city)) AS home,
                  trim(regexp_replace(lower(strip_accents(customer_name)), '\s+', ' ', 'g')) AS name
           FROM bank_accounts),
q AS (SELECT a.account_id AS account_id_a, b.account_id AS account_id_b, levenshtein(a.name, b.name)::INT AS changes,
             coalesce(a.home = b.home, false) AS same_city, least(length(a.name), length(b.name)) AS n
      FROM p a JOIN p b ON a.account_id < b.account_id AND a.name <> '' AND b.name <> '')
SELECT account_id_a, account_id_b, changes, same_city
FROM q WHERE changes <= CASE WHEN n >= 10 THEN 2 WHEN n >= 5 THEN 1 ELSE 0 END
