"""DataFrame transformations used by the load jobs and reports."""
