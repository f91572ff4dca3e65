"""A table that replaces rows by key, applying small changes without a full rewrite or shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import materialize
from tallyhouse.sources import storage
from tallyhouse.sources.descriptions import apply_descriptions
from tallyhouse.sources.tables import Batch, Table

PATCH_THRESHOLD_BYTES = 64 * 1024**2
# A few keys may have many rows, so a patch is also compacted once its files exceed both limits.
SMALL_FILE_BYTES = 64 * 1024**2
PATCH_TO_BASE_RATIO = 1 / 8
# Hash table overhead per key, excluding the key's text.
_KEY_BYTES = 64
# In addition to data rows, a patch has a tombstone row per replaced key, with only this column set.
_REPLACED = "_replaced"


class PatchedTable(Table):
    """A base version plus a single patch whose rows override base rows with the same `key`.

    The key is a list of columns or SQL expressions. Only writers need to specify it.

    The total size of the patch keys is capped at `patch_bytes`, so reads can use a broadcast anti
    join and scan the base without shuffling it. A write rewrites only the patch; a full patch is
    compacted into a new base with the same join. Only a batch that is itself too large to broadcast
    requires a shuffle join.
    """

    _PATCH = "-patch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        patch_bytes: int = PATCH_THRESHOLD_BYTES,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.patch_bytes = patch_bytes

    def upsert(self, rows: DataFrame, batch: Batch) -> None:
        """Upsert `rows` (one per key), evaluating them exactly once as stateful streams require.

        A new stream reads its input from the beginning, so its first batch overwrites the table.
        """
        if batch.number == 0 and not self.has_batch(batch):
            self.replace(rows, batch=batch)
            return
        rows = materialize(rows, "upserts")
        self.replace_keys(rows.selectExpr(*self.key), rows, batch=batch)

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        description: str = "",
        columns: Mapping[str, str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Like `replace`, but only for the given `keys`. Each key may have zero or more `rows`."""
        if self.has_batch(batch):
            return
        keys = keys.select(
            _build_null_safe_key([f"`{name}`" for name in keys.columns]).alias(
                _REPLACED
            )
        )
        key_bytes = F.octet_length(F.concat_ws("", _REPLACED)) + _KEY_BYTES
        batch_bytes = keys.select(F.sum(key_bytes)).first()[0] or 0
        total_bytes = batch_bytes + self._facts().get("patch_bytes", 0)
        join_key = _build_null_safe_key(self.key)
        if total_bytes > self.patch_bytes or self._has_bulky_patch():
            unchanged = _exclude_keys(
                self.read(), join_key, keys, is_small=batch_bytes <= self.patch_bytes
            )
            self.replace(rows.unionByName(unchanged), description, columns, batch)
            return

        schema = apply_descriptions(rows.schema, columns or {})
        previous_patches = (
            self._read_patch(folder, schema) for folder in self._live()[1:]
        )
        unchanged = (
            _exclude_keys(patch, F.coalesce(_REPLACED, join_key), keys)
            for patch in previous_patches
        )
        folder = self._new_version(self._PATCH)
        union_by_name([rows.to(schema), keys, *unchanged]).write.options(
            **storage.NO_SUCCESS_FILE_OPTIONS
        ).parquet(folder)
        metadata = {
            "description": description,
            "batch": batch,
            "key": self.key,
            "patch_bytes": total_bytes,
        }
        self._commit(folder, schema, **metadata)

    def read(self) -> DataFrame:
        live_folders = self._live()
        if len(live_folders) < 2:
            return self.spark.read.schema(self.schema).parquet(*live_folders)
        metadata = self._facts(live_folders[1])
        schema = StructType.fromJson(metadata["schema"])
        base = self.spark.read.schema(schema).parquet(live_folders[0])
        patch = self._read_patch(live_folders[1], schema)
        replaced_keys = patch.select(_REPLACED).filter(F.isnotnull(_REPLACED))
        unchanged = _exclude_keys(
            base, _build_null_safe_key(metadata["key"]), replaced_keys
        )
        return patch.filter(F.isnull(_REPLACED)).drop(_REPLACED).unionByName(unchanged)

    def _has_bulky_patch(self) -> bool:
        base_size, *patch_sizes = map(storage.size, self._live())
        return sum(patch_sizes) > max(SMALL_FILE_BYTES, PATCH_TO_BASE_RATIO * base_size)

    def _read_patch(self, folder: str, schema: StructType) -> DataFrame:
        patch_schema = StructType(list(schema)).add(_REPLACED, ArrayType(StringType()))
        return self.spark.read.schema(patch_schema).parquet(folder)

    def _live(self) -> list[str]:
        versions = self._versions()
        base_versions = [
            folder for folder in versions if not folder.endswith(self._PATCH)
        ]
        return sorted({*base_versions[-1:], *versions[-1:]})


def _build_null_safe_key(key_exprs: Sequence[str]) -> Column:
    """Build an array join key. Nulls in arrays compare equal, so keys with nulls still match."""
    return F.array(*(F.expr(expr).cast("string") for expr in key_exprs))


def _exclude_keys(
    rows: DataFrame, key: Column, keys: DataFrame, is_small: bool = True
) -> DataFrame:
    excluded_keys = keys.toDF("_gone")
    return rows.join(
        F.broadcast(excluded_keys) if is_small else excluded_keys,
        key == F.col("_gone"),
        "left_anti",
    )
