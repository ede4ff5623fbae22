"""What every job needs from its cluster: a session, settings, shared storage and concurrency."""
