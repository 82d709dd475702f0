"""DataFrame operators for any numeric table."""
