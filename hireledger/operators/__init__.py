"""Reusable DataFrame operators that tolerate heavily skewed keys."""
