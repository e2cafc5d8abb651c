"""Weather models and reports, implemented as DataFrame transformations."""
