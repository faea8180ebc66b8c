"""Sources and sinks: landed tables, snapshot files, the feed registry, HTTP fetch, tables written."""
