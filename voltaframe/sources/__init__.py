"""Sources and sinks: declared-schema readers, landing, workbook, listing and snapshot I/O."""
