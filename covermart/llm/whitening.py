"""Whitening embeddings: decorrelated leading components of unit variance.

Entries become whole numbers of 1/``scale``, so sums are exact and equal vectors
are found as such. The covariance is taken over the distinct vectors, so copies
don't pull it towards them: each task adds up the products of its centred
vectors, and the tasks' sums are added row by row. Only the mean and that matrix,
whose sizes depend on the dimensions alone, reach the driver; it finds the
leading components, which are broadcast to project every row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import numbered, place
from covermart.llm.eigen import leading_eigenvectors
from covermart.session import checkpoint_dir

#: Entries beyond this many units of 1/scale count as not finite: products of
#: larger ones would not be exact.
LARGEST = float(1 << 40)
LONG_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class Whitening:
    """What projects a vector; ``identity_error`` is the largest difference
    between the covariance of the whitened distinct vectors and the identity."""

    scale: int
    n: int
    sums: np.ndarray  # per dimension, over the distinct vectors
    components: np.ndarray  # one unit vector a row
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` projected on each component, in standard deviations; NaN
        on components without variance."""
        deviation = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (x - self.sums / self.n) @ self.components.T / deviation

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances of ``n * x`` to the sums; None beyond a long."""
        largest = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if largest * largest * max(1, x.shape[1]) <= LONG_MAX:
            far = self.n * x - self.sums
            return (far * far).sum(axis=1).tolist()
        sums = self.sums.tolist()
        exact = (sum((self.n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist())
        return [d if d <= LONG_MAX else None for d in exact]


def whole_units(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of every entry as longs; null where the vector is
    null or has an entry that is null, not finite or too large for exact sums."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < LARGEST, F.lit(False)) & ~F.isnan(c.cast("double")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the vectors ``x`` (divisor ``n``), centred before multiplying."""
    size, mean = len(sums), sums / n

    def matrix_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(list(rows.values()), pa.list_(pa.float64()))], ["i", "products"])

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _rows(batch.column(0), size) - mean
            total += centred.T @ centred
        yield matrix_rows(dict(enumerate(total)))

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), _rows(batch.column(1), size)):
                rows[i] = rows[i] + part if i in rows else part.copy()
        yield matrix_rows(rows)

    kind = "i int, products array<double>"
    rows = fit.mapInArrow(products, kind).repartition("i").mapInArrow(added, kind).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.i)]) / n


def project(units: DataFrame, model: Whitening) -> DataFrame:
    """``units`` (any columns, then the vectors ``x``) with ``x`` replaced by
    ``deviation`` and ``whitened``, one entry for each component."""
    kept = units.drop("x").schema
    names, size = kept.names, len(model.sums)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("x"), size)
            whitened = pa.array(list(model.whiten(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(model.deviations(x), pa.int64()), whitened],
                                             [*names, "deviation", "whitened"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return units.select(*names, "x").mapInArrow(run, f"{fields}{', ' if fields else ''}deviation long, whitened array<double>")


def fit_whitening(vectors: DataFrame, components: int = 4, scale: int = 256, vector_col: str = "embedding") -> Whitening | None:
    """The leading ``components`` of the distinct vectors' covariance.

    Vectors that :func:`whole_units` rejects are left out, and so are those of
    another length than most distinct vectors have (of equally common lengths,
    the greatest counts). None if no vector is left. The distinct vectors are
    written to the shared checkpoint folder, whose owner clears it.
    """
    spark = vectors.sparkSession
    path = f"{checkpoint_dir(spark)}/distinct-vectors-{uuid.uuid4().hex}"
    rows = numbered(vectors)
    x = whole_units(F.col(place(vectors, vector_col)), scale)
    rows.select(x.alias("x")).where("x is not null").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    most = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None or most["size"] == 0:
        return None
    fit, n = fit.where(F.size("x") == most["size"]), most["count"]
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    sums = np.array([r.total for r in sorted(sums, key=lambda r: r.pos)], np.int64)
    covariance = _covariance(fit, n, sums)
    values, axes = leading_eigenvectors(covariance, components)
    trace = float(np.trace(covariance))
    spread = values > trace * len(sums) * np.finfo(float).eps  # less is rounding
    values = np.where(spread, values, 0.0)
    model = Whitening(scale, n, sums, axes, values, values / trace if trace > 0 else np.full(len(values), np.nan))
    return Whitening(**{**model.__dict__, "identity_error": _identity_error(fit, model, int(spread.sum()))})


def _identity_error(fit: DataFrame, model: Whitening, components: int) -> float | None:
    """Measured over the distinct vectors, on the components that have variance."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return None
    whitened = F.col("whitened")
    found = project(fit, model).agg(*(F.covar_pop(whitened[i], whitened[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector's whitened components.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (of the row: the squared distance of ``n * x`` to the
    sum of all distinct ``x``; null beyond a long), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``. On a component
    without variance ``whitened`` is null. Vectors that :func:`fit_whitening`
    leaves out have no rows; rows that repeat an id are all returned; other
    columns are dropped. Without a model there are no rows.
    """
    rows = numbered(vectors).select(F.col(place(vectors, id_col)).alias("vec_id"), F.col(place(vectors, vector_col)).alias("vector"))
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    units = rows.select("vec_id", whole_units(F.col("vector"), model.scale).alias("x")).where(F.size("x") == len(model.sums))
    explained = F.array(*(F.lit(None if np.isnan(e) else float(e)).cast("double") for e in model.explained))
    return (project(units, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "value"))
            .select("vec_id", (F.col("i") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("value"), F.col("value")).alias("whitened"), F.get(explained, F.col("i")).alias("explained"),
                    F.lit(model.identity_error).cast("double").alias("identity_error"))
            .select(*columns))
