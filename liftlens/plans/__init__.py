"""Composed jobs over the landed source tables."""
