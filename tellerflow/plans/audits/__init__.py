"""Pipeline audits for missing, duplicate, late and modified records."""
