"""Column expressions shared by the jobs: money, dates, text and plan lookups."""
