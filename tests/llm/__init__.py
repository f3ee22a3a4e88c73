"""Tests for the LLM corpus operators."""
