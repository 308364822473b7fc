"""Library exceptions and configuration validation helpers."""


class ConfigError(ValueError):
    """Raised when a job's configuration is invalid."""


def require_non_empty(**settings: object) -> None:
    """Raise ``ConfigError`` if any setting is ``None`` or an empty string."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise ConfigError(f"missing mandatory setting: {', '.join(missing)}")


def require_positive(**settings: int) -> None:
    """Raise ``ConfigError`` if any setting is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise ConfigError(f"{name} must be at least 1, not {value}")
