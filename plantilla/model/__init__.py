"""Source and warehouse table definitions, and default business dates."""
