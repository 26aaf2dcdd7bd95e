"""Data-quality jobs: constraint checks, audits and reconciliations."""
