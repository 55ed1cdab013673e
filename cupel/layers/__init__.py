"""DataFrame transformations for the three medallion layers.

Bronze retains all raw data, Silver cleans it, and Gold aggregates it. The jobs that write the
results are in :mod:`cupel.plans`.
"""
