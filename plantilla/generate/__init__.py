"""Seeded synthetic HR data of any size, for demonstrations and load tests."""
