"""Purchase data sources: tables, JSON files, the HTTP feed and message topics."""
