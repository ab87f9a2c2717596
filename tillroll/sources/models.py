"""Versioned storage for fitted pipelines. Completion markers prevent loading a partially written model."""

from pyspark.ml import PipelineModel

from tillroll.sources.files import Location

_FINISHED_SUFFIX = ".finished"


def publish_model(model: PipelineModel, model_dir: Location) -> None:
    """Save the model as the next version in ``model_dir`` and mark it complete."""
    existing_versions = [int(name) for name in model_dir.names() if name.isdigit()]
    version = f"{max(existing_versions, default=0) + 1:06d}"
    model.save((model_dir / version).path)
    (model_dir / f"{version}{_FINISHED_SUFFIX}").publish_text("")


def has_model(model_dir: Location) -> bool:
    """Return whether ``model_dir`` contains a fully written model."""
    return bool(_list_finished_versions(model_dir))


def load_model(model_dir: Location) -> PipelineModel:
    """Load the latest fully written model from ``model_dir``."""
    versions = _list_finished_versions(model_dir)
    if not versions:
        raise FileNotFoundError(f"no model has been published at {model_dir.path}")
    return PipelineModel.load((model_dir / versions[-1]).path)


def _list_finished_versions(model_dir: Location) -> list[str]:
    return [
        name.removesuffix(_FINISHED_SUFFIX)
        for name in model_dir.names()
        if name.endswith(_FINISHED_SUFFIX)
    ]
