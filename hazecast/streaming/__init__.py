"""Structured Streaming jobs that incrementally update tables with new, late or corrected rows."""
