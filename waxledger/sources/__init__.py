"""Readers and writers for catalog tables, raw CSV deliveries and updatable tables."""
