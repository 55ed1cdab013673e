"""Persist a fitted model's parameters alongside its output tables."""

from dataclasses import asdict
from typing import Any, TypeVar

from cupel.storage.store import Commit, TableStore

Model = TypeVar("Model")


def save_model(commit: Commit, model: Any) -> None:
    """Save a model (a dataclass of numeric parameters) in the commit's ``marks`` metadata."""
    commit.marks[type(model).__name__] = asdict(model)


def load_model(store: TableStore, model_class: type[Model]) -> Model:
    """Load the most recently saved model of the given class."""
    return model_class(**store.marks[model_class.__name__])
