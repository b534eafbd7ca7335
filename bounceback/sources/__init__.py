"""Data sources and sinks: schema definitions, landed files, warehouse tables and snapshots."""
