SELECT count(*) AS policy_count FROM policy
