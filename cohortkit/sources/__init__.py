"""Reading tables and uploads, and publishing tables, reports and models."""
