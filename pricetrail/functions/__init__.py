"""Column expressions for text, titles, prices, button choices and time."""
