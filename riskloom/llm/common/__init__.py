"""Shared utilities for corpus operators: tokenisation, counting, lookups and connected components."""
