"""DataFrame transformations, from parsing to reporting."""
