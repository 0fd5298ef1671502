"""Datasets and findings for the merchandising dashboard."""
