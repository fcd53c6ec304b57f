"""DataFrame transformations that report on audit history, recorded traffic and the statement archive."""
