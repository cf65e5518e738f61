"""Descriptive statistics for gas measurements: cycles, background levels, episodes and cross-site comparisons."""
