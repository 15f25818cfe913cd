"""Application-facing lookups, paginated queries and summaries over the fact and feature tables."""
