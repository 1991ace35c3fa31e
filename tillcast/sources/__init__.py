"""Sources and sinks: the stored tables, the ERP export formats (headerless
and headed CSV, tab-separated with unknown names, gzip, Excel), format and
layout detection for a landing folder, and the report table writer."""
