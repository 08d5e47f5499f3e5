"""Column functions: text standardisation, Sunday-week dates and exact report arithmetic."""
