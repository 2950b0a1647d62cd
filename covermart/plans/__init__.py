"""Reports over the mart. Each function takes a :class:`~covermart.Mart` and
explicit parameters (epoch milliseconds) and returns a lazy DataFrame."""
