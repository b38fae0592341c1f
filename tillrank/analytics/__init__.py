"""Reports on scores, customers, revenue, products and data quality."""
