"""Column expressions: text parsing, exact ratios and tiers."""
