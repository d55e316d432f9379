"""Parse table identifiers in config. See ``quayside.functions.text`` for those stored in tables."""

from quayside.errors import ConfigError


def _pieces(identifier: str, quote: str, most: int) -> list[str]:
    parts = [part.strip(quote) for part in identifier.split(".")]
    if len(parts) > most:
        raise ConfigError(f"{identifier} has more than {most} pieces")
    return parts


def source_table(identifier: str) -> str:
    """Normalize ``[[database.]schema.]table`` to ``schema.table``; the default schema is public."""
    return ".".join(["public", *_pieces(identifier, quote='"', most=3)][-2:])


def destination_table(identifier: str) -> str:
    """Extract the table name from ``[database.]table``."""
    return _pieces(identifier, quote="`", most=2)[-1]
