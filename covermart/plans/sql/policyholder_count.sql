SELECT count(DISTINCT policyholder_locator) AS policyholder_count FROM policy
