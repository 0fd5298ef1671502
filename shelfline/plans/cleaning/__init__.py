"""Cleaning of the raw catalogue, and the quality gate that validates the result before publishing."""
