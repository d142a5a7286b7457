"""Bounded, deterministic samples of labelled documents, and their per-class feature totals."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import Sparse
from hireledger.llm.frames import deterministic_uniform
from hireledger.llm.tasks import Columns, map_batches, slice_texts


def sample_binary_labelled(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``max_rows`` documents labelled 0 or 1.

    Documents are sampled by id hash. Conflicting labels or texts resolve to the minimum value.
    """
    sampled_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


@dataclass(frozen=True)
class ClassSample:
    """A stratified sample with ``rows`` of ``text, class``.

    ``class`` is an index into ``names``, and ``sizes`` holds the class counts before sampling.
    """

    rows: DataFrame
    names: tuple[str, ...]
    sizes: np.ndarray

    @classmethod
    def draw(
        cls, docs_df: DataFrame, label_col: str, rows_per_class: int
    ) -> "ClassSample":
        """Sample about ``rows_per_class`` documents per non-null label, or all if it has fewer."""
        labelled_df = docs_df.select(
            "doc_id", "text", F.col(label_col).cast("string").alias("label")
        )
        labelled_df = labelled_df.filter("label IS NOT NULL")
        sizes = dict(sorted(labelled_df.groupBy("label").count().collect()))
        class_index = (
            F.array_position(F.lit(list(sizes)).cast("array<string>"), F.col("label"))
            - 1
        )
        fractions = F.lit([rows_per_class / size for size in sizes.values()]).cast(
            "array<double>"
        )
        sample_df = labelled_df.withColumn("class", class_index.cast("int")).filter(
            deterministic_uniform("doc_id", "text") < F.get(fractions, "class")
        )
        sample_df = sample_df.select(F.make_valid_utf8("text").alias("text"), "class")
        return cls(sample_df, tuple(sizes), np.array(list(sizes.values())))

    def _cell_totals(
        self, featurize: Callable[[pa.Array], Sparse], n_features: int
    ) -> DataFrame:
        """Return the ``total`` per populated ``cell``, defined as ``class * n_features + column``."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                for row_slice in slice_texts(batch["text"]):
                    matrix = featurize(batch["text"][row_slice])
                    classes = batch["class"][row_slice].to_numpy().astype(np.int64)
                    cells = pa.array(classes[matrix.rows] * n_features + matrix.columns)
                    encoded = cells.dictionary_encode()
                    yield encoded.dictionary, np.bincount(
                        encoded.indices.to_numpy(), matrix.values
                    )

        partial_sums_df = map_batches(
            self.rows, compute_partial_sums, "cell bigint, total double"
        )
        return partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total"))

    def totals(
        self, featurize: Callable[[pa.Array], Sparse], n_features: int
    ) -> np.ndarray:
        """Return a dense matrix of feature sums per class, aggregated in Spark."""
        cell_totals = self._cell_totals(featurize, n_features).toArrow()
        totals = np.zeros((len(self.names), n_features))
        totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
        return totals

    def sparse_totals(
        self, featurize: Callable[[pa.Array], Sparse], n_features: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``totals`` in sparse form: the feature indices and their sums for each class."""
        cells_df = self._cell_totals(featurize, n_features).selectExpr(
            f"cell div {n_features} AS class",
            f"struct(int(cell % {n_features}) AS column, total) AS used",
        )
        grouped_df = cells_df.groupBy("class").agg(
            F.expr("sort_array(collect_list(used)) AS used")
        )
        class_totals = grouped_df.toArrow()
        totals = [(np.zeros(0, np.int32), np.zeros(0))] * len(self.names)
        for class_index, entries in zip(
            class_totals["class"].to_pylist(), class_totals["used"]
        ):
            totals[class_index] = tuple(
                np.array(values) for values in entries.values.flatten()
            )
        return totals
