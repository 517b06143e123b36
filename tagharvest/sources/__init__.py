"""Sources and sinks: the archive, landing and delivery datasets, payload lines, the catalog."""
