"""Data quality: column rules, key and domain audits, and feed-level checks."""
