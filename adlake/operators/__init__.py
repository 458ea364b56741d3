"""DataFrame-to-DataFrame operators: shaping, keyed dedup, merge, checks and audits."""
