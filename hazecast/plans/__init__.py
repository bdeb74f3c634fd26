"""Air-quality domain logic, as DataFrame transformations that write no output tables."""
