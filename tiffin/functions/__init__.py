"""Column expressions shared by the operators: rounding, calendar, text parsing, pricing."""
