"""Sources and sinks: raw landing tables, delivered CSV text, and stored models."""
