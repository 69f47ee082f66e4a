"""Column expressions shared by the reports: rounding, calendar, labels."""
