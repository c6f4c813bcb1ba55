"""Operators that prepare a document collection for language-model training."""
