"""Writers for versioned Parquet tables and review workbooks. Files are never overwritten."""
