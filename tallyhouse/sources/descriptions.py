"""Column descriptions, stored as schema comments. Nested fields are addressed by dotted path."""

from collections.abc import Iterator, Mapping

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def column_descriptions(
    data_type: DataType, prefix: str = ""
) -> Iterator[tuple[str, str | None]]:
    """Recursively yield (path, description) for each struct field. Arrays add no path segment."""
    if isinstance(data_type, ArrayType):
        yield from column_descriptions(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name, field.metadata.get("comment")
            yield from column_descriptions(field.dataType, f"{prefix}{field.name}.")


def apply_descriptions(
    schema: StructType, descriptions: Mapping[str, str]
) -> StructType:
    """Return `schema` with `descriptions` as comments. Raise ValueError for unknown columns."""
    unknown_columns = sorted(
        descriptions.keys() - dict(column_descriptions(schema)).keys()
    )
    if unknown_columns:
        raise ValueError(
            f"descriptions for columns that don't exist: {unknown_columns}"
        )

    def annotate(data_type: DataType, prefix: str) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(annotate(data_type.elementType, prefix))
        if not isinstance(data_type, StructType):
            return data_type
        fields = []
        for field in data_type:
            path = prefix + field.name
            metadata = {"comment": descriptions[path]} if path in descriptions else {}
            fields.append(
                StructField(
                    field.name, annotate(field.dataType, f"{path}."), True, metadata
                )
            )
        return StructType(fields)

    return annotate(schema, "")
