"""Structured Streaming jobs. Late data is never dropped, so none of them sets a watermark."""
