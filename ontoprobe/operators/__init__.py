"""DataFrame transformations: the audit stages and the graph algorithms used by the reports."""
