SELECT DISTINCT * FROM financial_transaction
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM financial_transaction) GROUP BY id HAVING count(*) = 1)
