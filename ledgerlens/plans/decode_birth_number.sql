-- Gender and birth date from the birth number (women: month + 50; year 19YY).
SELECT client_id,
       CASE WHEN (birth_number // 100) % 100 > 50 THEN 1 ELSE 0 END AS gender,
       make_date(CAST(1900 + birth_number // 10000 AS BIGINT),
                 CAST(CASE WHEN (birth_number // 100) % 100 > 50 THEN (birth_number // 100) % 100 - 50
                           ELSE (birth_number // 100) % 100 END AS BIGINT),
                 CAST(birth_number % 100 AS BIGINT)) AS birthdate
FROM client
