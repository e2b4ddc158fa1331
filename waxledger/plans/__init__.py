"""Catalog jobs, implemented as DataFrame transformations."""
