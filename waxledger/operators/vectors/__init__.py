"""Sparse vector operators: scaling, dimensionality reduction, nearest neighbours and density-based clustering."""
