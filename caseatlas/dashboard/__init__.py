"""Dashboard panel data for a single view, all logged views, or the full history."""
