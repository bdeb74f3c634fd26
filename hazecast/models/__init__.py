"""Forecast models: tree ensembles that are trained, stored and scored using Spark tables."""
