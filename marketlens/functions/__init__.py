"""Column expressions for dates, money and text."""
