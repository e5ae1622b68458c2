"""Models that infer information missing from a migration. Each model is stored as a table."""
