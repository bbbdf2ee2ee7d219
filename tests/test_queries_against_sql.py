"""Every query that has a statement in ``mirqam.queries.sql`` must return the same as DuckDB."""

import inspect
import pkgutil
from importlib import import_module
from importlib.resources import files

import pytest

from mirqam import queries
from mirqam.queries.sql import load_sql
from tests.support import assert_matches_sql

QUERIES = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, "mirqam.queries.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
}
SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in files("mirqam.queries.sql").iterdir()
    if file.name.endswith(".sql") and not file.name.startswith("with_")
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)


@pytest.mark.parametrize(
    "name", ["cleaning_funnel", "pair_similarity", "stream_word_counts"]
)
def test_query_matches_sql_with_stop_word_join(spark, long_stop_list_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, long_stop_list_dir), load_sql(name), long_stop_list_dir
    )
