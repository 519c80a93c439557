"""Jobs: each takes (spark, base_dir), reads the landed tables under ``base_dir``
and returns the result DataFrame without triggering an action (unless it writes)."""
