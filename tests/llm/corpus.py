"""Edge-case documents and shared test helpers."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from mirqam.sources.tables import create_small_dataframe
from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally for intermediate results.
CLASHING_NAMES = (
    "node key _key draw size count copies weight target quota _quota _copy _documents _row_key "
    "_short_key text_hash features id capture _capture _rule host slice digest pieces spans"
).split()


def odd_documents() -> list[tuple]:
    """Return edge-case document rows. All personal data in them is synthetic."""
    long_text = " ".join(f"word{i % 9973} and" for i in range(60_000))
    rows = [
        (1, "The cat sat on the mat and looked at the door.", "en", "web"),
        (2, "Der Hund schläft unter dem Tisch und träumt.", "de", "web"),
        (2, "Der Hund schläft unter dem Tisch und träumt.", "de", "web"),
        (2, "Ein anderer Text unter derselben Nummer.", "de", "books"),
        (3, None, "en", "web"),
        (4, "", None, None),
        (5, " \t\r\n", "en", ""),
        (6, "12 34 !!", "en", "Web"),
        (7, "Write to jane@example.org or call +1 (555) 010-0199.", None, None),
        (8, long_text, "en", "books"),
        (9, "the CAT  sat on the\nmat and looked at the door.", "en", "ünï"),
        (10, "İ ▁ 😀\x00\u00a0\ufeffمرحبا <s> e\u0301", "en", "web"),
        (None, "A row that has no id at all.", "en", "web"),
        (None, None, None, None),
        (-(2**62), "one", "en", "web"),
    ]
    return [(*row, len(row[1]) if row[1] else None) for row in rows]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def evaluate_on_texts(spark, texts: Iterable[str | None], column: Column) -> list:
    """Evaluate an expression on the ``text`` column and return its values in input order."""
    df = create_small_dataframe(spark, enumerate(texts), "position int, text string")
    result = df.select("position", column.alias("value")).toArrow().sort_by("position")
    return result["value"].to_pylist()


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    component_by_node = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search("EvalPython|InPandas|InArrow|PythonUDF", get_physical_plan(df))
    )
