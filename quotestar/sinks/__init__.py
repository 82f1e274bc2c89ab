"""Sinks: the staging table, versioned star tables and atomic publication."""
