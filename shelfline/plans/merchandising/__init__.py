"""Analyses for assortment planning and shelf space allocation."""
