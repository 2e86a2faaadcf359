"""Small per-value helpers that run inside tasks: names, text forms, service client, CSV records."""
