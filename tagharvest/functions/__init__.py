"""Column expressions: hashtags, mentions, UTC dates and creation-time parsing."""
