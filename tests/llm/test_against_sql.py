"""Check the corpus queries against reference SQL run in DuckDB over the shared tables."""

import duckdb
import pytest

from tallyhouse.llm import queries, sql
from tests.helpers import assert_same_rows


def training_triples(spark, data_dir):
    return queries.training_triples(queries.read_table(spark, data_dir, "embeddings"))


SQL_BY_JOB = {
    training_triples: sql.TRAINING_TRIPLES,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
    queries.texts_without_boilerplate: sql.TEXTS_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_reference_sql(result_of, data_dir, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert result_of(job).schema.types == expected.schema.types
    assert_same_rows(result_of(job).to_pylist(), expected.to_pylist())
