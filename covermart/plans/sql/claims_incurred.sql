WITH part AS (SELECT * FROM sub_claim WHERE created_timestamp <= 1669100400000),
reserve AS (
  SELECT reserve_id, amount FROM reserve_revision WHERE created_timestamp <= 1669100400000
  QUALIFY row_number() OVER (PARTITION BY reserve_id ORDER BY created_timestamp DESC, id DESC) = 1),
cost AS (
  SELECT c.locator AS claim_locator, c.policy_locator, c.product_name,
         (SELECT currency FROM policy WHERE locator = c.policy_locator) AS currency,
         (SELECT sum(p.amount) FROM claim_payable p JOIN part s ON s.locator = p.sub_claim_locator
          WHERE s.claim_locator = c.locator AND p.reserve_type = 'loss' AND p.created_timestamp <= 1669100400000) AS paid_loss,
         (SELECT sum(p.amount) FROM claim_payable p JOIN part s ON s.locator = p.sub_claim_locator
          WHERE s.claim_locator = c.locator AND p.reserve_type = 'expense' AND p.created_timestamp <= 1669100400000) AS paid_expense,
         (SELECT sum(r.amount) FROM part s JOIN reserve r ON r.reserve_id = s.loss_reserve_id WHERE s.claim_locator = c.locator) AS reserved_loss,
         (SELECT sum(r.amount) FROM part s JOIN reserve r ON r.reserve_id = s.expense_reserve_id WHERE s.claim_locator = c.locator) AS reserved_expense
  FROM claim c WHERE NOT c.discarded AND c.created_timestamp <= 1669100400000)
SELECT claim_locator, policy_locator, product_name, currency,
       coalesce(paid_loss, 0)::DECIMAL(28, 2) AS paid_loss, coalesce(paid_expense, 0)::DECIMAL(28, 2) AS paid_expense,
       coalesce(reserved_loss, 0)::DECIMAL(28, 2) AS reserved_loss, coalesce(reserved_expense, 0)::DECIMAL(28, 2) AS reserved_expense,
       (coalesce(paid_loss, 0) + coalesce(paid_expense, 0) + coalesce(reserved_loss, 0) + coalesce(reserved_expense, 0))::DECIMAL(28, 2) AS incurred
FROM cost
