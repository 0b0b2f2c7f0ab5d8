"""Column expressions for referral sheet fields: dates, identifiers and names."""
