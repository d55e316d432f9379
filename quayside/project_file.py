"""Load a project configuration from its directory.

The directory contains ``project.toml``, models in ``models/NAME.sql``, seed files in
``seeds/NAME/``, and test queries in ``tests/NAME.sql`` that must return no rows.

The keys in each section map to the fields of the corresponding class, such as ``Model`` or
``MirrorConfig``. Durations are written as ``{ hours = 12 }``.
"""

import tomllib
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from pathlib import Path

from quayside.errors import ConfigError
from quayside.operators.quality import DataTest
from quayside.plans.batches import RangeBatches
from quayside.plans.models import Model
from quayside.project import FreshnessRule, ProjectConfig
from quayside.schema.specs import TableSpec
from quayside.schema.types import declared_type
from quayside.sources.datasets import SourceTable
from quayside.sources.seeds import Seed
from quayside.sources.tables import Layout
from quayside.streaming.mirror_config import MirrorConfig, TableMapping

PROJECT_FILE = "project.toml"
KNOWN_SECTIONS = (
    "variables",
    "inputs",
    "sources",
    "remote_tables",
    "snapshots",
    "destinations",
    "publications",
    "mirror_defaults",
    "mirrors",
    "seeds",
    "model_defaults",
    "models",
    "tests",
    "freshness",
)

# These settings must be lists: a string would silently be treated as a list of characters.
LIST_SETTINGS = {
    "depends_on",
    "tags",
    "unique_key",
    "version",
    "sort_by",
    "exclude",
    "long_columns",
    "unbounded_numerics",
}


def read_project(project_dir: str | Path) -> ProjectConfig:
    """Load and validate the project in ``project_dir``, rejecting unknown sections and keys."""
    project_dir = Path(project_dir).resolve()
    try:
        raw_config = tomllib.loads(
            (project_dir / PROJECT_FILE).read_text(encoding="utf-8")
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(
            f"cannot read {project_dir / PROJECT_FILE}: {error}"
        ) from error
    if unknown := sorted(raw_config.keys() - KNOWN_SECTIONS):
        raise ConfigError(f"{PROJECT_FILE} has the unknown sections {unknown}")
    sections = {name: raw_config.get(name, {}) for name in KNOWN_SECTIONS}
    mirrors = {
        name: sections["mirror_defaults"] | overrides
        for name, overrides in sections["mirrors"].items()
    }
    tests = [
        _build_from_settings(partial(DataTest, name), name, settings)
        for name, settings in sections["tests"].items()
    ]
    statements = _read_sql_files(project_dir / "tests")
    return ProjectConfig(
        variables=sections["variables"],
        inputs=list(sections["inputs"]),
        sources=[
            table
            for entry in sections["sources"].items()
            for table in _parse_source_tables(*entry)
        ],
        remote_tables=sections["remote_tables"],
        snapshots=sections["snapshots"],
        destinations=[
            _parse_table_spec(*entry) for entry in sections["destinations"].items()
        ],
        mirrors=[
            _parse_mirror(*entry, sections["publications"]) for entry in mirrors.items()
        ],
        feeds={
            name: settings["feed"]
            for name, settings in mirrors.items()
            if "feed" in settings
        },
        seeds=[_parse_seed(project_dir, *entry) for entry in sections["seeds"].items()],
        models=_load_models(
            project_dir, sections["model_defaults"], sections["models"]
        ),
        tests=[
            *tests,
            *(DataTest(name, "no_rows", f"tests/{name}") for name in statements),
        ],
        test_statements={
            f"tests/{name}": statement for name, statement in statements.items()
        },
        freshness=[
            _parse_freshness_rule(*entry) for entry in sections["freshness"].items()
        ],
    )


def _build_from_settings(
    make: Callable, name: str, settings: Mapping, **readers: Callable
):
    """Call ``make`` with ``settings`` as kwargs, applying the per-key parsers in ``readers``."""
    for key in sorted(LIST_SETTINGS.intersection(settings)):
        if not isinstance(settings[key], list):
            raise ConfigError(f"the setting {key} of {name} must be a list")
    try:
        parsed = {
            key: reader(settings[key])
            for key, reader in readers.items()
            if key in settings
        }
        return make(**{**settings, **parsed})
    except TypeError as error:
        raise ConfigError(f"the settings of {name} are wrong: {error}") from error


def _parse_batch_size(value: Mapping | int) -> timedelta | int:
    return timedelta(**value) if isinstance(value, Mapping) else value


def _parse_duration(value: Mapping) -> timedelta:
    return timedelta(**value)


def _parse_table_spec(name: str, columns: Mapping) -> TableSpec:
    """Build a table spec, failing on unknown types at load time rather than mid-run."""
    spec = _build_from_settings(partial(TableSpec.of, name), name, {"columns": columns})
    for column in spec.columns:
        declared_type(column.type_override or column.data_type)
    return spec


def _parse_source_tables(source: str, tables: Mapping) -> list[SourceTable]:
    def build_source_table(
        name: str, columns: Mapping, stored_as: str | None = None
    ) -> SourceTable:
        return SourceTable(source, _parse_table_spec(name, columns), stored_as or name)

    return [
        _build_from_settings(partial(build_source_table, name), name, settings)
        for name, settings in tables.items()
    ]


def _parse_mirror(name: str, settings: Mapping, publications: Mapping) -> MirrorConfig:
    def get_publication_tables(publication: str) -> list[str]:
        if not isinstance(publications.get(publication), list):
            raise ConfigError(
                f"the publication {publication} of {name} is no list of tables"
            )
        return publications[publication]

    return _build_from_settings(
        partial(MirrorConfig, name),
        name,
        {key: value for key, value in settings.items() if key != "feed"},
        mappings=lambda mappings: [
            _build_from_settings(TableMapping, name, mapping) for mapping in mappings
        ],
        flush_interval=_parse_duration,
        publication=get_publication_tables,
    )


def _parse_seed(project_dir: Path, name: str, settings: Mapping) -> tuple[Seed, str]:
    """Return the seed and its data directory.

    Executors read the seed files, so on a cluster the ``folder`` setting must use shared storage.
    """
    settings = dict(settings)
    seed_dir = settings.pop("folder", f"file:{project_dir / 'seeds' / name}")
    return _build_from_settings(partial(Seed, name), name, settings), seed_dir


def _read_sql_files(sql_dir: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _load_models(
    project_dir: Path, defaults: Mapping, settings: Mapping
) -> list[Model]:
    statements = _read_sql_files(project_dir / "models")
    if missing := sorted(settings.keys() - statements.keys()):
        raise ConfigError(f"the models {missing} have settings but no statement")
    return [
        _build_from_settings(
            partial(Model, name, statement),
            name,
            {**defaults, **settings.get(name, {})},
            columns=partial(_parse_table_spec, name),
            layout=partial(_build_from_settings, Layout, name),
            batches=partial(
                _build_from_settings, RangeBatches, name, size=_parse_batch_size
            ),
        )
        for name, statement in statements.items()
    ]


def _parse_freshness_rule(table: str, settings: Mapping) -> FreshnessRule:
    make_rule = partial(FreshnessRule, table)
    return _build_from_settings(
        make_rule,
        table,
        settings,
        warn_after=_parse_duration,
        error_after=_parse_duration,
    )
