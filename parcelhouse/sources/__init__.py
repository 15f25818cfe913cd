"""Schema definitions, readers for raw and landed data, and the stored tables that jobs publish."""
