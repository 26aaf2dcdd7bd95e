"""Load plans: the batch jobs that populate and maintain stored tables."""
