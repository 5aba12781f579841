"""Jobs of (session, tables folder) → DataFrame, one per query, and the
end-to-end chains from raw inputs to stored tables and forecasts."""
