"""Sources and sinks: table readers, text lines and JSON-lines document collections."""
