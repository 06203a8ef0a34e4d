"""Reading the log tables and streams, and writing the log store, alerts and quarantine."""
