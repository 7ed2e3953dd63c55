"""Data sources and sinks: input tables, providers, the lake and CSV exports."""
