"""Base classes for learned transforms as ``pyspark.ml`` Estimator and Model pairs.

A fit aggregates the table to a few statistics per column (fences, modes,
level lists). They are small and bounded, so the Model keeps them as a JSON
parameter: it saves and loads with the standard ML writers, runs inside a
``Pipeline``, and applies unchanged to any other table with those columns.
Statistics that grow with the data, such as one median per group, are a table
that is saved with the Model.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tabprep.session import fresh_work_folder


class HasColumns(Params):
    """The columns a stage reads; empty means the stage chooses them when fitting."""

    columns = Param(Params._dummy(), "columns", "input columns", typeConverter=TypeConverters.toListString)

    def getColumns(self) -> list[str]:
        return list(self.getOrDefault(self.columns))


class HasExclude(Params):
    """Columns a stage never touches, such as the key and the label."""

    exclude = Param(Params._dummy(), "exclude", "columns left alone", typeConverter=TypeConverters.toListString)

    def getExclude(self) -> list[str]:
        return list(self.getOrDefault(self.exclude))


class HasStats(Params):
    """Fitted statistics, stored as JSON text so they persist with the stage."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def getStats(self) -> Any:
        return json.loads(self.getOrDefault(self.stats))


class FittedModel(Model, HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """A Model whose whole state is its JSON statistics."""

    @keyword_only
    def __init__(self, *, stats: str = "{}") -> None:
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    @classmethod
    def from_stats(cls, stats: Any):
        return cls(stats=json.dumps(stats))


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table(self.sparkSession).write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str):
        model = super().load(path)
        model._set(stats=json.dumps(model.getStats() | {"table": f"{path}/table"}))
        return model


class TableModel(FittedModel):
    """A Model whose statistics include a table that may be too large for a parameter.

    Until the model is saved, the table lies in the shared work folder. A saved model
    holds it in its own folder, which can be copied or moved as a whole.
    """

    @classmethod
    def from_table(cls, stats: dict, table: DataFrame):
        path = fresh_work_folder(table.sparkSession, "fitted-tables")
        table.write.parquet(path)
        return cls.from_stats(stats | {"table": path})

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.getStats()["table"])

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class ColumnsEstimator(Estimator, HasColumns, HasExclude, DefaultParamsReadable, DefaultParamsWritable):
    """An Estimator over a list of columns, with keyword parameters."""

    def _init_defaults(self) -> None:
        self._setDefault(columns=[], exclude=[])


class StatelessTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A Transformer with no fitted state."""


class DropColumns(StatelessTransformer, HasColumns):
    """Drops the named columns that are present."""

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from tabprep.operators.profile import col

        gone = set(self.getColumns())
        return dataset.select(*[col(c) for c in dataset.columns if c not in gone])
