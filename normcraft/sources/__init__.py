"""Sources and sinks: declared-schema table readers, workbook ingest and export,
and staged table replacement."""
