"""Reading sources and sinks: landing JSON, versioned Parquet tables, the catalog and the run log."""
