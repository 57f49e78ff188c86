"""Column expressions: text cleaning, ratios, dates and code lists."""
