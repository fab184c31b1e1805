"""Model-agnostic DataFrame transformations."""
