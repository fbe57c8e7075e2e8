"""Column expressions: arithmetic, dates, bar validation rules and signal labels."""
