"""Sources and sinks: topic scans, message decoding, archives, live and daily tables, frames."""
