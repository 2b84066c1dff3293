"""Record sources and sinks: logs, archives and state tables."""
