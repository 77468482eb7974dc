"""Composite datasets and reports built from the operators."""
