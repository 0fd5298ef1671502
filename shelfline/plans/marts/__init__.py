"""The star schema: a staging view, product and outlet dimensions, and the fact table."""
