"""Incremental loads with Structured Streaming: silver (and gold) and raw,
ordered by arrival so that late documents and replays change nothing wrong."""
