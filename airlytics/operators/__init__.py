"""DataFrame-to-DataFrame operators over readings, rules, lookups and requests."""
