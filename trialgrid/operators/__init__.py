"""Reusable DataFrame -> DataFrame operators.  Results stay distributed; only bounded values (scalars,
row counts, the names of keys too large for one task) reach the driver."""
