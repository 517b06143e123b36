"""DataFrame-to-DataFrame operators: search, transforms, checks and reports."""
