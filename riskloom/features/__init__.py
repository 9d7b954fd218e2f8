"""Applicant-level features derived from the application and history tables.

A feature is computed only if all of its input columns are present.
"""
