"""DataFrame -> DataFrame operators over incident tables and their reports."""
