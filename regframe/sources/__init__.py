"""Sources and sinks: captured tables, CSV, workbooks and snapshots."""
