"""Scans and sinks: input tables, raw log files, raw ticket CSV, lake writers and warehouse tables."""
