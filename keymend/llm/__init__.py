"""Large-scale preparation of language-model training text."""
