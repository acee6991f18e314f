"""Persistence for fitted models and vector indexes, so they can be reused across Spark applications.

Everything is stored as Parquet on the cluster's file system, at a path that must not already exist. Arrays use NumPy's
native format and nothing is pickled, so loading never executes stored code.
"""

import io
from collections.abc import Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from spendloom.llm.centroids import CentroidGraph
from spendloom.llm.language import LanguageModel
from spendloom.llm.quality import OrdinalModel
from spendloom.llm.semi_crf import SemiCrf
from spendloom.llm.tasks import ship_package
from spendloom.llm.toxicity import FactorizationMachine
from spendloom.llm.vector_index import VectorIndex, VectorSet

Model = TypeVar("Model", FactorizationMachine, LanguageModel, OrdinalModel, SemiCrf)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a classifier. Its size depends on the number of hash buckets, not on the corpus size."""
    _save_arrays(spark, vars(model), path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved classifier, which scores like the original. Raises ``TypeError`` if it isn't a ``model_class``."""
    return model_class(**_load_arrays(spark, path))


def save_index(index: VectorIndex, path: str) -> None:
    """Save an index. Its centroids are written last, so an interrupted save can't be loaded."""
    tables = {
        "entries": index.vectors.entries,
        "members": index.vectors.members,
        "postings": index.postings,
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    metadata = {
        "centroids": index.graph.value.centroids,
        "largest_norm": index.largest_norm,
        "sizes": index.list_sizes,
    }
    _save_arrays(
        index.postings.sparkSession,
        metadata | {"dimension": index.dimension},
        f"{path}/centroids",
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load a saved index, ready for searching. The source table it was built from isn't required."""
    metadata = _load_arrays(spark, f"{path}/centroids")
    ship_package(spark)
    graph = spark.sparkContext.broadcast(CentroidGraph(metadata["centroids"]))
    vectors = VectorSet(
        spark.read.parquet(f"{path}/entries"), spark.read.parquet(f"{path}/members")
    )
    postings = spark.read.parquet(f"{path}/postings")
    return VectorIndex(
        metadata["dimension"],
        metadata["largest_norm"],
        graph,
        metadata["sizes"],
        vectors,
        postings,
    )


def _save_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    spark.createDataFrame(pa.table({"archive": [archive.getvalue()]})).write.parquet(
        path
    )


def _load_arrays(spark: SparkSession, path: str) -> dict[str, ArrayLike]:
    ((archive,),) = spark.read.parquet(path).collect()
    return {
        name: array if array.ndim else array.item()
        for name, array in np.load(io.BytesIO(archive)).items()
    }
