"""Declarative data quality checks on the models, and audits that trace invalid values back to their rows."""
