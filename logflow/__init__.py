"""Parse, transform, route and audit log records with Spark, in batch or streaming mode."""

from logflow.errors import ConfigError
from logflow.session import get_session

__all__ = ["ConfigError", "get_session"]
