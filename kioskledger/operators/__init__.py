"""Settlement steps implemented as DataFrame transformations."""
