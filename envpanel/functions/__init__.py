"""Column expressions: casts, text cleanup, calendar labels, geometry text."""
