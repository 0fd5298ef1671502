"""Text corpus preparation for language model training: deduplication, filtering, mixing and encoding.

Operators read only the `doc_id` and `text` columns unless documented otherwise. They handle edge cases consistently:
null text is treated as empty, null ids sort last, and rows with the same id but different text are separate
documents. Empty input produces empty output. Nothing else in the library imports this package.
"""
