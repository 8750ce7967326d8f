"""Column expressions used inside the operators: dates, money, numbers, text, draws."""
