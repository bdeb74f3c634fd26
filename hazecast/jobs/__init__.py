"""Batch jobs. Each runs a plan, writes its output, quarantines invalid input and reports counts."""
