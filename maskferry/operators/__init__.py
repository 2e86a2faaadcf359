"""DataFrame operators: column choice and text forms, protection, numbering, messages, audits, profiling."""
