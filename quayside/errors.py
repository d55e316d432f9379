"""Exceptions that jobs raise for expected failure conditions."""


class QuaysideError(Exception):
    """Base class for all Quayside errors."""


class ConfigError(QuaysideError):
    """A declaration or setting is invalid, or does not match the tables it references."""


class ContractError(QuaysideError):
    """Rows or columns violate the target table's contract."""


class SchemaChangeError(QuaysideError):
    """A batch's columns differ from the target table's, and the table disallows the change."""

    def __init__(self, table: str, added: list[str], removed: list[str]):
        super().__init__(
            f"columns of {table} changed: added {added}, removed {removed}"
        )
        self.added = added
        self.removed = removed


class TableNotFoundError(QuaysideError):
    """The table does not exist in the warehouse."""


class ConcurrentWriteError(QuaysideError):
    """Another writer changed the table while this write was running."""


class RunFailedError(QuaysideError):
    """A model build or a data test failed."""
