SELECT * FROM financial_transaction QUALIFY row_number() OVER (PARTITION BY id ORDER BY posted_timestamp) = 1
