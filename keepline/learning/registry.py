"""Model registry that stores model versions and tracks the serving version for each role."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from keepline.learning.model import PRODUCTION_RECIPE, ChurnModel, Recipe, load_recipe
from keepline.sources import files
from keepline.sources.workspace import Workspace


class ModelRole(NamedTuple):
    """A model use case and the recipe it requires."""

    name: str
    recipe: Recipe


BATCH_SCORING_ROLE = ModelRole("batch_scoring", PRODUCTION_RECIPE)
PIPELINE_ROLE = ModelRole("pipeline", PRODUCTION_RECIPE)
REFRESH_ROLE = ModelRole("refresh", PRODUCTION_RECIPE)
STREAM_SCORING_ROLE = ModelRole(
    "stream_scoring", Recipe(capped=False, balancing="class_weights")
)
RETRAINING_ROLE = ModelRole("retraining", Recipe(capped=False, balancing="none"))


@dataclass(frozen=True)
class ModelRegistry:
    """Stores models under ``versions/<n>`` and an append-only promotion log per role under ``serving/<role>``.

    Nothing is ever overwritten, and a promotion atomically writes one file that points to a complete version.
    If a run is interrupted, the previous model keeps serving. Roles are isolated from each other.
    """

    spark: SparkSession
    path: str
    role: ModelRole

    @classmethod
    def of(cls, workspace: Workspace, role: ModelRole) -> "ModelRegistry":
        return cls(workspace.spark, workspace.path("models"), role)

    def version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version}"

    def register(self, model: ChurnModel, **metrics: Any) -> int:
        """Save a new model version with its metrics and return the version number."""
        version = files.get_max_entry_number(self.spark, f"{self.path}/versions") + 1
        model.save(self.spark, self.version_path(version))
        files.create_json(self.spark, self._measures_path(version), metrics)
        return version

    def promote(self, version: int) -> None:
        """Set the serving version, which must match the role's recipe. Promote an earlier version to roll back."""
        if not files.exists(self.spark, self._measures_path(version)):
            raise ValueError(f"{self.path} has no complete version {version}")
        recipe = load_recipe(self.spark, self.version_path(version))
        if recipe != self.role.recipe:
            raise ValueError(
                f"version {version} has {recipe}, but {self.role.name} needs {self.role.recipe}"
            )
        entry_id = files.get_max_entry_number(self.spark, self._promotions) + 1
        files.create_json(
            self.spark, f"{self._promotions}/{entry_id}", {"version": version}
        )

    def serving_version(self) -> int | None:
        entry_id = files.get_max_entry_number(self.spark, self._promotions)
        return (
            files.read_json(self.spark, f"{self._promotions}/{entry_id}")["version"]
            if entry_id
            else None
        )

    def ensure_serving(self, train_fn: Callable[[], ChurnModel]) -> int:
        """Return the serving version, first training and promoting a model with ``train_fn`` if there is none."""
        if self.serving_version() is None:
            self.promote(self.register(train_fn()))
        return self.serving_version()

    def load(self, version: int) -> ChurnModel:
        return ChurnModel.load(self.spark, self.version_path(version))

    def measures(self, version: int) -> dict[str, Any]:
        return files.read_json(self.spark, self._measures_path(version))

    @property
    def _promotions(self) -> str:
        return f"{self.path}/serving/{self.role.name}"

    def _measures_path(self, version: int) -> str:
        return f"{self.version_path(version)}/measures.json"
