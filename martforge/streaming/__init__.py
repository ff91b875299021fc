"""The marts' loads and checks driven by Structured Streaming."""
