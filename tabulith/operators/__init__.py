"""Reusable, domain-agnostic DataFrame transformations."""
