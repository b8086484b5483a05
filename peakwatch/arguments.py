"""Argument validation that fails fast, before any Spark job starts."""


def require_positive(**arguments: float) -> None:
    """Raise ``ValueError`` unless every keyword argument is positive."""
    for name, value in arguments.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")


def require_between(min_value: float, max_value: float, **arguments: float) -> None:
    """Raise ``ValueError`` unless every keyword argument is within the inclusive range."""
    for name, value in arguments.items():
        if not min_value <= value <= max_value:
            raise ValueError(
                f"{name} must be from {min_value} to {max_value}, got {value}"
            )
