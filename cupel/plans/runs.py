"""Build the layers in order, so that an interrupted run can resume where it stopped."""

import logging
from collections.abc import Callable, Mapping

from cupel.storage.store import Commit, TableStore

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
CURRENT = "current"
STALE = "stale"
MISSING = "missing"

_MARK, _TABLES_MARK = "layers", "layer_tables"

_logger = logging.getLogger(__name__)


def get_layer_status(store: TableStore) -> dict[str, str]:
    """Return each layer's status: ``current``, ``missing``, or ``stale`` if its input changed."""
    return {**dict.fromkeys(LAYERS, MISSING), **store.marks.get(_MARK, {})}


def list_stale_tables(store: TableStore) -> list[str]:
    """Return the names of all tables in stale layers."""
    tables = store.marks.get(_TABLES_MARK, {})
    status = get_layer_status(store)
    return [
        name
        for layer, names in tables.items()
        if status[layer] == STALE
        for name in names
    ]


def run_layers(
    store: TableStore,
    builders: Mapping[str, Callable[[Commit], object]],
    settings: Mapping[str, object],
    input_changed: Callable[[], bool],
    stop_after: str = GOLD,
    rebuild: str | None = None,
) -> None:
    """Build missing or stale layers, up to and including ``stop_after``.

    A layer and all downstream layers are marked stale if it was built with different ``settings``,
    is named by ``rebuild``, or is Bronze and its input has changed. The stale status is committed
    before any build starts. Each layer is then built in a single atomic commit.
    """
    for layer in (stop_after, rebuild or BRONZE):
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; choose from {LAYERS}")
    store.refresh()
    expected_marks = {
        layer: {f"{layer}_settings": repr(settings.get(layer))} for layer in LAYERS
    }

    def is_outdated(layer: str) -> bool:
        same_settings = expected_marks[layer].items() <= store.marks.items()
        return (
            layer == rebuild
            or not same_settings
            or (layer == BRONZE and input_changed())
        )

    current = [
        layer for layer, status in get_layer_status(store).items() if status == CURRENT
    ]
    if first_outdated := next(filter(is_outdated, current), None):
        stale = dict.fromkeys(current[current.index(first_outdated) :], STALE)
        with store.commit() as commit:
            commit.marks[_MARK] = get_layer_status(store) | stale
    for layer in LAYERS[: LAYERS.index(stop_after) + 1]:
        if get_layer_status(store)[layer] == CURRENT:
            _logger.info("The %s layer in %s is current", layer, store.root)
        else:
            with store.commit() as commit:
                _build_layer(commit, layer, builders[layer])
                commit.marks |= expected_marks[layer]


def _build_layer(
    commit: Commit, layer: str, builder: Callable[[Commit], object]
) -> None:
    """Build a layer, first unregistering its previous tables so that no obsolete ones remain."""
    tables = commit.marks.get(_TABLES_MARK, {})
    commit.forget(*tables.get(layer, ()))
    other_tables = set(commit.names)
    builder(commit)
    commit.marks[_TABLES_MARK] = tables | {
        layer: sorted(set(commit.names) - other_tables)
    }
    commit.marks[_MARK] = get_layer_status(commit.store) | {layer: CURRENT}
