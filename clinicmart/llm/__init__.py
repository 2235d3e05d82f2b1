"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenisation.

Each module implements one DataFrame operator, and ``jobs`` applies them to the corpus tables. Operators
that add columns overwrite input columns with the same names and preserve all others. Nothing else in the
library depends on this package.
"""
