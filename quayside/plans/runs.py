"""Run selected models in dependency order and write an audit record for each."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from typing import Any

from quayside.errors import ConfigError, RunFailedError
from quayside.functions.times import utc_now
from quayside.plans.audit import AuditLog, AuditRecord
from quayside.plans.models import Model, Run, build
from quayside.session import run_in_parallel
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The audit records of one run, in build order."""

    run_id: int
    records: Sequence[AuditRecord]

    @property
    def errors(self) -> dict[str, str]:
        return {
            record.model_name: record.error
            for record in self.records
            if record.status == "error"
        }

    def raise_for_errors(self) -> None:
        if self.errors:
            raise RunFailedError(f"run {self.run_id} failed: {self.errors}")


def with_inferred_dependencies(
    warehouse: Warehouse, models: Sequence[Model]
) -> list[Model]:
    """Extend each SQL model's ``depends_on`` with the model references found by Spark's parser."""
    names = {model.name.lower(): model.name for model in models}

    def infer_dependencies(model: Model) -> Model:
        if not isinstance(model.definition, str):
            return model
        referenced = {
            names[table]
            for table in names.keys() & warehouse.tables_read_by(model.definition)
        }
        return replace(
            model, depends_on=sorted({*model.depends_on, *referenced - {model.name}})
        )

    return list(map(infer_dependencies, models))


def group_by_dependency_level(models: Iterable[Model]) -> list[list[Model]]:
    """Group enabled models into topological levels, each depending only on earlier levels."""
    by_name = {model.name: model for model in models if model.enabled}
    graph = {name: by_name.keys() & model.depends_on for name, model in by_name.items()}
    sorter, levels = TopologicalSorter(graph), []
    try:
        sorter.prepare()
    except CycleError as error:
        raise ConfigError(f"the models {error.args[1]} depend on each other") from error
    while ready := sorted(sorter.get_ready()):
        levels.append([by_name[name] for name in ready])
        sorter.done(*ready)
    return levels


def _resolve_selector(selector: str, sorted_models: Sequence[Model]) -> set[str]:
    term = selector.strip("+")
    matches = {
        model.name
        for model in sorted_models
        if term in (model.name, *(f"tag:{tag}" for tag in model.tags))
    }
    if not matches:
        log.warning("the selector %s matches no model", selector)
    upstream, downstream = set(matches), set(matches)
    for model in reversed(sorted_models):
        if selector.startswith("+") and model.name in upstream:
            upstream.update(model.depends_on)
    for model in sorted_models:
        if selector.endswith("+") and downstream.intersection(model.depends_on):
            downstream.add(model.name)
    return upstream | downstream


def select_models(
    models: Iterable[Model], select: Sequence[str] = (), exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of enabled models that are selected and not excluded, in build order.

    A selector is a model name or ``tag:NAME``. A ``+`` prefix includes all upstream models, and a
    ``+`` suffix includes all downstream models. If ``select`` is empty, all models are selected.
    """
    sorted_models = [
        model for level in group_by_dependency_level(models) for model in level
    ]
    names = [model.name for model in sorted_models]
    selected = (
        set().union(
            *(_resolve_selector(selector, sorted_models) for selector in select)
        )
        if select
        else set(names)
    )
    selected = selected.difference(
        *(_resolve_selector(selector, sorted_models) for selector in exclude)
    )
    return [name for name in names if name in selected]


def run_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    select: Sequence[str] = (),
    exclude: Sequence[str] = (),
    variables: Mapping[str, Any] | None = None,
    full_refresh: bool = False,
    fail_fast: bool = True,
    retry: bool = False,
    threads: int = 1,
) -> RunResult:
    """Build the selected models and record each outcome in the audit table.

    A failed model keeps its existing table. With ``fail_fast``, all remaining models are skipped;
    otherwise, only downstream models are. ``retry`` reuses the models that the audit table lists
    as completed in the previous run. Up to ``threads`` independent models are built concurrently.

    Dependencies of SQL models are inferred automatically. A Python model fails if it reads a model
    that is not an upstream dependency, because that model might be stale.
    """
    if threads < 1:
        raise ConfigError("a run needs at least one thread")
    models = with_inferred_dependencies(warehouse, models)
    enabled = frozenset(model.name for model in models if model.enabled)
    upstream = {}
    selected = set(select_models(models, select, exclude))
    audit_log = AuditLog.open(warehouse)
    completed = audit_log.finished_models(audit_log.last_run_id) if retry else set()
    run = Run(warehouse, audit_log.start_run(), variables or {}, full_refresh)
    records = []
    flushed_count = 0
    failed_or_blocked = set()

    def run_or_skip(model: Model) -> AuditRecord:
        if model.name in completed:
            return AuditRecord(run.run_id, model.name, "reused", utc_now(), utc_now())
        if failed_or_blocked if fail_fast else model.name in failed_or_blocked:
            return AuditRecord(run.run_id, model.name, "skipped", utc_now(), utc_now())
        return _run_model(model, replace(run, unordered=enabled - upstream[model.name]))

    for level in group_by_dependency_level(models):
        for node in level:
            upstream[node.name] = {node.name}.union(
                *(upstream.get(name, ()) for name in node.depends_on)
            )
        failed_or_blocked.update(
            [
                model.name
                for model in level
                if failed_or_blocked.intersection(model.depends_on)
            ]
        )
        pending = [model for model in level if model.name in selected]
        while pending:
            results = run_in_parallel(
                warehouse.spark, run_or_skip, pending[:threads], threads
            )
            pending = pending[threads:]
            records += results
            failed_or_blocked.update(
                record.model_name for record in results if record.status == "error"
            )
            # Flush audit records immediately for work that is costly to repeat; buffer the rest.
            if any(record.rows_written is not None for record in results):
                audit_log.append(records[flushed_count:])
                flushed_count = len(records)
    audit_log.append(records[flushed_count:])
    return RunResult(run.run_id, records)


def _run_model(model: Model, run: Run) -> AuditRecord:
    started_at = utc_now()
    try:
        rows_written = build(model, run)
    except Exception as error:
        log.error("run %d: %s failed: %s", run.run_id, model.name, error)
        return AuditRecord(
            run.run_id, model.name, "error", started_at, utc_now(), None, str(error)
        )
    log.info("run %d: built %s", run.run_id, model.name)
    return AuditRecord(
        run.run_id, model.name, "success", started_at, utc_now(), rows_written
    )
