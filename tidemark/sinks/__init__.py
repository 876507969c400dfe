"""Writers: staging tables, document collections, and CSV/JSON exports that read back exactly."""
