"""I/O for exports, stored tables, databases and the shared scratch directory."""
