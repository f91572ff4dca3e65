"""A model is a named, described function from DataFrames to a DataFrame."""

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.functions.text import is_true
from tallyhouse.operators.tuning import cluster_by_date
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class Model:
    """A table definition. Call it with DataFrames, or let `Tables` supply its inputs.

    `inputs` are other models or names of raw tables. `columns` and `details` map the headline
    and the supporting columns to their descriptions; nested fields go by dotted path. A `reused`
    model is read several times downstream, so it is worth computing once. `shares` are upstream
    models for which that holds only when this one is built. A long history that is read by period
    names the date column that it is `dated_by`, and is published in that order.

    Models that begin alike have one `first_step`: a model over the same inputs, whose rows
    `function` takes in their place. If those are the current records of an `entity`, it says so.
    `paths` gives, for each column that is read from a payload, the JSON paths that are tried.
    """

    name: str
    description: str
    function: Callable[..., DataFrame]
    inputs: tuple["Model | str", ...]
    columns: Mapping[str, str] = field(default_factory=dict)
    details: Mapping[str, str] = field(default_factory=dict)
    reused: bool = False
    shares: tuple["Model", ...] = ()
    dated_by: str | None = None
    first_step: "Model | None" = None
    entity: str | None = None
    paths: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __call__(self, *frames: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        if self.first_step:
            frames = (self.first_step(*frames, settings=settings),)
        return self.apply(*frames, settings=settings)

    @property
    def arguments(self) -> tuple["Model | str", ...]:
        return (self.first_step,) if self.first_step else self.inputs

    def apply(self, *frames: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        """The model's rows, given those of its `arguments`."""
        wants_settings = "settings" in inspect.signature(self.function).parameters
        frame = (
            self.function(*frames, settings)
            if wants_settings
            else self.function(*frames)
        )
        return frame.selectExpr(*self.names) if self.columns else frame

    def describe(self, *names: str) -> dict[str, str]:
        """Descriptions of some columns, for a model that passes them on unchanged."""
        return {name: self.descriptions[name] for name in names}

    @property
    def descriptions(self) -> dict[str, str]:
        return {**self.columns, **self.details}

    @property
    def names(self) -> list[str]:
        return _top_level_columns(self.descriptions)

    @property
    def headline(self) -> list[str]:
        return _top_level_columns(self.columns)

    @property
    def upstream(self) -> set["Model | str"]:
        """Every model and raw table that this one is built from, directly or not."""
        models = (source for source in self.inputs if isinstance(source, Model))
        return set(self.inputs).union(*(source.upstream for source in models))

    @property
    def raw_tables(self) -> set[str]:
        return {source for source in self.upstream if isinstance(source, str)}


def model(
    *inputs: Model | str, name: str = "", **options
) -> Callable[[Callable[..., DataFrame]], Model]:
    """Declare a function as a model, described by its docstring and by default named after it."""

    def declare(function: Callable[..., DataFrame]) -> Model:
        description = " ".join((function.__doc__ or "").split())
        return Model(
            name or function.__name__, description, function, inputs, **options
        )

    return declare


def _top_level_columns(descriptions: Mapping[str, str]) -> list[str]:
    return [name for name in descriptions if "." not in name]


class Tables:
    """The models of one warehouse as DataFrames.

    With `lazy`, nothing is computed or written. With `missing_ok`, an absent raw table is empty.
    With `landed_by`, rows that landed later are left out, which rebuilds the models as they were
    then.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        *,
        lazy: bool = False,
        missing_ok: bool = False,
        landed_by: Column | None = None,
    ):
        self.warehouse = warehouse
        self.settings = settings
        self._lazy = lazy
        self._missing_ok = missing_ok
        self._landed_by = landed_by
        self._frames: dict[Model | str, DataFrame] = {}
        self._shared: set[Model | str] = set()
        self._locks: dict[Model | str, Lock] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Tables":
        """Models over the raw tables in `data_dir`, which is only read."""
        return cls(Warehouse.over(spark, data_dir), settings)

    def build(self, wanted: Model) -> DataFrame:
        self._shared.update(wanted.shares)
        inputs = run_concurrently(self.warehouse.spark, self.read, wanted.arguments)
        return wanted.apply(*inputs, settings=self.settings)

    def share_inputs(self, models: Iterable[Model]) -> None:
        """Compute once whatever more than one of these models reads."""
        readers = Counter(source for wanted in models for source in wanted.arguments)
        self._shared.update(source for source, count in readers.items() if count > 1)

    def headline(self, wanted: Model) -> DataFrame:
        """A model without its supporting columns, which then aren't computed."""
        return self.build(wanted).select(*wanted.headline)

    def read(self, source: Model | str) -> DataFrame:
        """A raw table or model, shared by all who read it."""
        with self._locks.setdefault(source, Lock()):
            if source not in self._frames:
                self._frames[source] = self._load(source)
            return self._frames[source]

    def publish(self, wanted: Model, layer: str) -> DataFrame:
        """Replace the model's table in `layer`. Models built afterwards read that table."""
        table = self.warehouse.table(layer, wanted.name)
        rows = self.build(wanted)
        rows = cluster_by_date(rows, wanted.dated_by) if wanted.dated_by else rows
        published = table.replace(rows, wanted.description, wanted.descriptions)
        self._frames[wanted] = published
        return published

    def use_published(self, wanted: Model, layer: str) -> None:
        """Read the model from its table in `layer`, if there is one, instead of building it."""
        table = self.warehouse.table(layer, wanted.name)
        if table.exists():
            self._frames[wanted] = table.read()

    def _load(self, source: Model | str) -> DataFrame:
        if isinstance(source, str):
            rows = self.warehouse.raw(source, self._missing_ok)
            is_cut_off = self._landed_by is not None and "_loaded_at" in rows.columns
            return (
                rows.filter(~is_true(rows["_loaded_at"] > self._landed_by))
                if is_cut_off
                else rows
            )
        frame = self.build(source)
        is_read_often = source.reused or source in self._shared
        return (
            materialize(frame, source.name)
            if is_read_often and not self._lazy
            else frame
        )
