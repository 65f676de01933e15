"""Stored tables and published views."""

from regimekit.sinks.store import TableStore, new_token, publish_view

__all__ = ["TableStore", "new_token", "publish_view"]
