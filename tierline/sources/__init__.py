"""Sources and sinks: raw table reads, JDBC scans, Bronze landing, incremental
extraction with watermarks, and Silver/Gold table writes."""
