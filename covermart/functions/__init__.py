"""Column expressions: time slices, calendar labels, exact money arithmetic, field JSON."""
