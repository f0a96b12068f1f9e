"""Sources and sinks: raw table readers with declared schemas, CSV and
Parquet writers, named materialisation and the landing of yearly batches."""
