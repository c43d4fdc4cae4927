"""Consistent synthetic data for all three source systems, for trying out the library."""
