"""Gradient-boosted trees, fitted from gradient histograms that Spark aggregates over all rows.

Spark ML's built-in boosting lacks leaf regularisation, a maximum leaf count and patience-based early
stopping on a validation metric, all of which the credit models need.
"""
