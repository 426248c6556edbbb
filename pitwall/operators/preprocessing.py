"""Feature preprocessing fitted on the fit rows only: standardisation and one-hot encoding.

* Standardisation centres each numeric feature on its fit-row mean and divides
  by the population deviation (1 for a constant column). MLlib's scaler uses
  the sample deviation and zeroes constant columns, so the fitted scaler is a
  ``SQLTransformer`` carrying the fitted constants; a missing value is scored
  as the mean (0 after scaling).
* The vocabulary of each categorical feature is the set of values seen in the
  fit rows, ids in numeric order and bands in text order. It is fixed with
  ``StringIndexerModel.from_labels(handleInvalid='keep')``, which sends an
  unseen or missing value to one extra last index. The encoder takes the
  category count from the indexer's metadata (the labels plus that extra
  index) and drops the last one (``dropLast=True``), so an unseen value
  encodes as an all-zero block.
* ``VectorAssembler`` puts the seven scaled numbers first, then the blocks.

All stages are standard MLlib stages, so the fitted preprocessing saves and
loads with the classifier as one ``PipelineModel``. Only the fitted statistics
(two numbers per numeric feature) and the vocabularies (bounded by the
dimension tables) reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import CATEGORICAL_FEATURES, ID_FEATURES, NUMERIC_FEATURES

SCALED_SUFFIX = "_z"
KEY_SUFFIX = "_key"
INDEX_SUFFIX = "_idx"
ONEHOT_SUFFIX = "_onehot"


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing state: scaler statistics and category vocabularies."""

    stats: dict[str, tuple[float, float, float]]  # feature -> (mean, population stddev, scale)
    vocab: dict[str, list[str]]  # feature -> categories as text, in slot order

    @property
    def width(self) -> int:
        return len(self.stats) + sum(len(v) for v in self.vocab.values())

    def slot_features(self) -> list[str]:
        """Source feature name of every assembled slot, in slot order."""
        names = list(self.stats)
        for f, cats in self.vocab.items():
            names += [f] * len(cats)
        return names


def category_key(c: str, is_id: bool) -> Column:
    """Category text of a value: integer ids as plain digits (``4.0`` reads as ``4``), bands as given."""
    v = F.col(c)
    if not is_id:
        return v.cast("string")
    d = v.cast("double")
    return F.when(d == F.floor(d), F.floor(d).cast("long").cast("string"))


def fit_preprocessing(
    fit_rows: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ids: Sequence[str] = ID_FEATURES,
) -> Preprocessing:
    """Scaler statistics (one aggregate) and vocabularies (one distinct pass) over ``fit_rows``."""
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = fit_rows.agg(*aggs).collect()[0] if aggs else {}
    stats = {}
    for c in numeric:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        mean = 0.0 if mean is None else float(mean)
        sd = 0.0 if sd is None else float(sd)
        stats[c] = (mean, sd, sd if sd != 0.0 else 1.0)
    if not categorical:
        return Preprocessing(stats=stats, vocab={})
    pairs = fit_rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), category_key(c, c in ids).alias("category")) for c in categorical])
        ).alias("p")
    ).select("p.*").where(F.col("category").isNotNull()).distinct()
    found: dict[str, list[str]] = {c: [] for c in categorical}
    for r in pairs.collect():
        found[r["feature"]].append(r["category"])
    vocab = {c: sorted(v, key=(lambda x: (int(x),)) if c in ids else (lambda x: (x,))) for c, v in found.items()}
    return Preprocessing(stats=stats, vocab=vocab)


def scaler_statement(prep: Preprocessing, ids: Sequence[str] = ID_FEATURES) -> str:
    """SQL of the fitted scaler and category keys, for a ``SQLTransformer``."""
    parts = []
    for c, (mean, _sd, scale) in prep.stats.items():
        parts.append(f"coalesce((CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({scale!r}), 0.0D) AS `{c}{SCALED_SUFFIX}`")
    for c in prep.vocab:
        if c in ids:
            d = f"CAST(`{c}` AS DOUBLE)"
            key = f"CASE WHEN {d} = floor({d}) THEN CAST(CAST(floor({d}) AS BIGINT) AS STRING) END"
        else:
            key = f"CAST(`{c}` AS STRING)"
        parts.append(f"{key} AS `{c}{KEY_SUFFIX}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def model_inputs(df: DataFrame, prep: Preprocessing, *columns: str) -> DataFrame:
    """``columns`` as they are, then the scaled numbers and the category keys."""
    prepared = SQLTransformer(statement=scaler_statement(prep)).transform(df)
    return prepared.select(*columns, *[f"{c}{SCALED_SUFFIX}" for c in prep.stats], *[f"{c}{KEY_SUFFIX}" for c in prep.vocab])


def model_arrays(prep: Preprocessing, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Scaled numbers, and the place of each category in its vocabulary (-1: not there)."""
    numbers = [np.asarray(rows.column(f"{c}{SCALED_SUFFIX}"), float) for c in prep.stats]
    codes = []
    for c, categories in prep.vocab.items():
        keys = rows.column(f"{c}{KEY_SUFFIX}")
        codes.append(np.asarray(pc.fill_null(pc.index_in(keys, pa.array(categories, keys.type)), -1)))
    return np.stack(numbers, 1), np.array(codes, np.int64).reshape(len(codes), rows.num_rows).T


def preprocessing_pipeline(prep: Preprocessing, output: str = "features") -> Pipeline:
    """Unfitted pipeline of the preprocessing stages (only the encoder sizes remain to fit)."""
    stages = [SQLTransformer(statement=scaler_statement(prep))]
    for c, cats in prep.vocab.items():
        stages.append(
            StringIndexerModel.from_labels(cats, inputCol=f"{c}{KEY_SUFFIX}", outputCol=f"{c}{INDEX_SUFFIX}", handleInvalid="keep")
        )
    cats = list(prep.vocab)
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}{INDEX_SUFFIX}" for c in cats],
            outputCols=[f"{c}{ONEHOT_SUFFIX}" for c in cats],
            dropLast=True,
            handleInvalid="error",
        )
    )
    stages.append(
        VectorAssembler(
            inputCols=[f"{c}{SCALED_SUFFIX}" for c in prep.stats] + [f"{c}{ONEHOT_SUFFIX}" for c in cats],
            outputCol=output,
        )
    )
    return Pipeline(stages=stages)


def fit_preprocessing_model(fit_rows: DataFrame, prep: Preprocessing) -> PipelineModel:
    """Fit the pipeline's encoder on the fit rows (every vocabulary index occurs there)."""
    return preprocessing_pipeline(prep).fit(fit_rows)


def scaler_statistics_frame(spark: SparkSession, prep: Preprocessing) -> DataFrame:
    rows = [(c, m, sd, scale) for c, (m, sd, scale) in prep.stats.items()]
    return spark.createDataFrame(rows, "feature string, mean double, stddev double, scale double")


def vocabulary_frame(spark: SparkSession, prep: Preprocessing) -> DataFrame:
    rows = [(f, c, i) for f, cats in prep.vocab.items() for i, c in enumerate(cats)]
    return spark.createDataFrame(rows, "feature string, category string, slot int")


def scaled_columns(df: DataFrame, prep: Preprocessing, key: str = "resultId") -> DataFrame:
    """Each numeric feature as (value - mean) / scale with the fitted statistics."""
    return df.select(
        key, *[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, _sd, s) in prep.stats.items()]
    )


def _indicators(place: Column, size: int) -> Column:
    """``size`` zeros with a one at ``place`` (from 1; 0: none), cut from one constant array around its only one."""
    around = F.array(*[F.lit(float(i == size)) for i in range(1, 2 * size + 1)])
    return F.slice(around, F.lit(size + 1) - place.cast("int"), F.lit(size))


def one_hot_array(prep: Preprocessing, ids: Sequence[str] = ID_FEATURES) -> Column:
    """The indicator blocks of every categorical feature as one array<double>."""
    blocks = []
    for c, cats in prep.vocab.items():
        key = category_key(c, c in ids)
        if cats:
            place = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in cats]), key), F.lit(0))
            blocks.append(_indicators(place, len(cats)))
    return F.concat(*blocks) if blocks else F.array().cast("array<double>")


def assembled_array(prep: Preprocessing) -> Column:
    """Seven scaled numbers followed by the indicator blocks, as array<double>."""
    scaled = F.array(*[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) for c, (m, _sd, s) in prep.stats.items()])
    return F.concat(scaled, one_hot_array(prep))


def slot_importance(prep: Preprocessing, importances: Sequence[float]) -> Mapping[str, float]:
    """Sum slot importances per source feature, normalised to total 1."""
    totals: dict[str, float] = {f: 0.0 for f in list(prep.stats) + list(prep.vocab)}
    for name, v in zip(prep.slot_features(), importances):
        totals[name] += float(v)
    s = sum(totals.values())
    return {f: (v / s if s else 0.0) for f, v in totals.items()}
