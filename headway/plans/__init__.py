"""Jobs that chain operators, sources and sinks: daily batch, ingest, and the named queries."""
