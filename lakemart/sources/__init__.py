"""Sources and sinks: input tables, raw-zone files and layer tables."""
