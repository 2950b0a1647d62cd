WITH ft AS (SELECT * FROM financial_transaction QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT strftime(DATE '1970-01-01' + CAST(floor((posted_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m-%d') AS day, type, sum(amount) AS amount, count(*) AS line_count FROM ft GROUP BY ALL
