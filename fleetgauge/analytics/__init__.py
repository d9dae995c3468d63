"""Reports on metric samples, implemented as DataFrame transformations."""
