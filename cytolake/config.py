"""Study configuration classes and their YAML/JSON loaders."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cytolake.sources.files import HadoopFileSystem
from cytolake.sources.inputs import InputSpec, parse_input_specs

QC_MODES = ("auto", "manual")
DOUBLET_METHODS = ("scrublet",)


@dataclass(frozen=True)
class QcConfig:
    """Quality-control filters for cells and genes.

    ``auto`` mode drops cells more than ``nmads`` median absolute deviations from their file's median;
    ``manual`` mode applies the inclusive thresholds, where ``None`` means unbounded. ``min_genes`` and
    ``min_cells`` apply in both modes. A cell with no counts has NaN percentages, which disables the percentage
    thresholds for its whole file unless ``ignore_nan`` is set to compute them from the remaining cells.
    """

    mode: str = "auto"
    nmads: float = 5.0
    min_genes: int | None = 200
    min_cells: int | None = 5
    max_genes: int | None = None
    min_counts: float | None = 500
    max_counts: float | None = 60000
    max_mito: float | None = 15
    max_ribo: float | None = 60
    max_hb: float | None = 1
    ignore_nan: bool = False

    def __post_init__(self):
        if self.mode not in QC_MODES:
            raise ValueError(
                f"Unknown QC mode {self.mode!r}; expected one of {QC_MODES}"
            )


@dataclass(frozen=True)
class DoubletConfig:
    """Doublet detection settings, including the expected rate and the number of simulated doublets per cell.

    Profiles are compared using up to ``n_components`` components of each file's ``n_genes`` most variable genes.
    """

    enabled: bool = True
    method: str = DOUBLET_METHODS[0]
    doublet_rate: float = 0.1
    sim_doublet_ratio: float = 2.0
    remove_after_detection: bool = True
    seed: int = 0
    n_genes: int = 300
    n_components: int = 30

    def __post_init__(self):
        if self.enabled and self.method.lower() not in DOUBLET_METHODS:
            raise ValueError(
                f"Unknown doublet method {self.method!r}; expected one of {DOUBLET_METHODS}"
            )
        if not 0 < self.doublet_rate < 1 or self.sim_doublet_ratio <= 0:
            raise ValueError(
                "doublet_rate must lie between 0 and 1, and sim_doublet_ratio above 0"
            )
        if self.n_genes < 1 or self.n_components < 1:
            raise ValueError("n_genes and n_components must be positive")


@dataclass(frozen=True)
class EmbeddingConfig:
    """PCA, neighbour graph and UMAP settings. ``n_neighbors`` includes the cell itself."""

    n_top_genes: int = 2000
    n_pcs: int = 20
    n_pcs_prot: int = 10
    n_neighbors: int = 15
    exact_neighbors: bool = True
    umap_n_components: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.n_neighbors < 2:
            raise ValueError(
                "n_neighbors counts the cell itself and must be at least 2"
            )


@dataclass(frozen=True)
class ClusteringConfig:
    """Community detection algorithms and the resolutions to run them at."""

    leiden: bool = True
    louvain: bool = True
    resolutions: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8, 1.0)
    seed: int = 0


@dataclass(frozen=True)
class PreprocessConfig:
    """Settings for preprocessing a merged dataset: QC, doublet detection, embedding and clustering."""

    qc: QcConfig = QcConfig()
    doublets: DoubletConfig = DoubletConfig()
    embedding: EmbeddingConfig = EmbeddingConfig()
    clustering: ClusteringConfig = ClusteringConfig()
    store_raw_counts: bool = True


@dataclass(frozen=True)
class AnnotationConfig:
    """Cell-type annotation settings: the directory of model tables and one or more model names."""

    model_dir: str
    models: str | tuple[str, ...] = ()
    majority_voting: bool = True

    def __post_init__(self):
        if not self.models:
            raise ValueError(
                "No cell-type models configured: annotation.models is empty"
            )
        names = (
            (self.models,)
            if isinstance(self.models, str)
            else tuple(dict.fromkeys(self.models))
        )
        object.__setattr__(self, "models", names)


@dataclass(frozen=True)
class SubtypeConfig:
    """Settings for subclustering each cell type.

    Genes must be detected in at least ``min_cells`` cells of the type. Types with few cells are not split.
    """

    embedding: EmbeddingConfig = EmbeddingConfig()
    min_cells: int | None = QcConfig.min_cells
    max_unsplit_cells: int = 20
    resolution: float = 1.0
    n_markers: int = 20


@dataclass(frozen=True)
class StudyConfig:
    """Top-level study configuration. If ``modalities`` is unset, all modalities in the inputs are used."""

    inputs: tuple[InputSpec, ...]
    annotation: AnnotationConfig
    results_dir: str = "results"
    modalities: tuple[str, ...] | None = None
    preprocessing: PreprocessConfig = PreprocessConfig()
    markers_per_cluster: int = 20

    def __post_init__(self):
        object.__setattr__(self, "inputs", parse_input_specs(self.inputs))


SECTIONS = {
    "preprocessing": PreprocessConfig,
    "qc": QcConfig,
    "doublets": DoubletConfig,
    "embedding": EmbeddingConfig,
    "clustering": ClusteringConfig,
    "annotation": AnnotationConfig,
}


def config_from_dict(config_cls: type, settings: Mapping | None):
    """Build a config dataclass from nested mappings. Unknown keys raise, so typos cannot fall back to defaults."""
    settings = dict(settings or {})
    fields = dataclasses.fields(config_cls)
    if unknown := sorted(settings.keys() - {field.name for field in fields}):
        raise ValueError(f"Unknown settings for {config_cls.__name__}: {unknown}")
    if missing := [
        f.name
        for f in fields
        if f.default is dataclasses.MISSING and f.name not in settings
    ]:
        raise ValueError(f"Missing settings for {config_cls.__name__}: {missing}")
    for key, value in settings.items():
        if key in SECTIONS:
            settings[key] = config_from_dict(SECTIONS[key], value)
        elif isinstance(value, list):
            settings[key] = tuple(value)
    return config_cls(**settings)


def read_settings(spark: SparkSession, path: str) -> dict:
    """Parse a settings file as JSON if its name ends in ``.json``, otherwise as YAML."""
    text = HadoopFileSystem(spark).read_text(path)
    if path.lower().endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading a YAML configuration needs PyYAML; a .json file does not"
        ) from error
    return yaml.safe_load(text) or {}


def read_config(spark: SparkSession, path: str) -> StudyConfig:
    """Read and validate a study's configuration file."""
    return config_from_dict(StudyConfig, read_settings(spark, path))
