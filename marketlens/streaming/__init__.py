"""Reports kept current from streamed input with Structured Streaming."""
