"""DataFrame operators. None creates a session, changes its configuration or collects a table."""
