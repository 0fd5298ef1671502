"""Spark jobs for merchandising analytics on a retail chain's catalogue.

A *listing* is one item offered in one outlet. Its revenue *potential* is its price times its share of
shelf space. The jobs ingest and clean listings, model them as a star schema, run data quality tests on
the models and answer merchandising queries.
"""

__version__ = "0.1.0"
