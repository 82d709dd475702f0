"""Persistence for models with small, JSON-serializable parameters."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from neighborframe.operators.scaling import Scaler
from neighborframe.sources.folders import Folder


@dataclass(frozen=True)
class ScaledModel:
    """Base class for models that scale their input. Other fields must be JSON-serializable."""

    scaler: Scaler

    def save(self, folder: Folder) -> None:
        """Save the model as a new version in ``folder``."""
        folder.write(settings=asdict(self))

    @classmethod
    def load(cls, folder: Folder):
        """Load the latest model version from ``folder``."""
        fields = folder.latest().settings
        return cls(**{**fields, "scaler": Scaler(**fields["scaler"])})
