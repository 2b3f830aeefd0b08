"""Preparing text for language-model training: one module per operation, all on Spark."""
