"""Session, visitor and page analytics jobs, and their SQL queries."""
