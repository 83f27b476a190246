"""Readers for raw inputs and the warehouse of derived tables."""
