"""DataFrame transformations that never pull a whole table or all of a key's rows into one task."""
