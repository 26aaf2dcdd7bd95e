"""Statistical models fitted to the HR records."""
