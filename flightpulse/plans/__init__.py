"""User-facing datasets composed from the operators."""
