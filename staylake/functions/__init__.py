"""Column expressions shared by the reports: clock, calendar, text and enum order."""
