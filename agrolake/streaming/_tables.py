"""Small helpers shared by the streaming writers."""

from __future__ import annotations


def start(writer, checkpoint: str, trigger: dict | None):
    """Start a stream writer with its checkpoint and trigger (default: all available input)."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
