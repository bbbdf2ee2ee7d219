"""What the exact queries return, stated once more in plain SQL for DuckDB.

The statements favour clarity over speed and share no code with the queries, which the tests
compare with them. Files named ``with_*`` hold common table expressions that the others include by
writing the name in double braces, as they do ``built_in_stop_words``.
"""

import re
from importlib.resources import files

from mirqam.functions.lexicon import DEFAULT_STOP_WORDS


def load_sql(name: str) -> str:
    """The statement in ``<name>.sql``, with its includes filled in."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = text.replace("{{built_in_stop_words}}", str(list(DEFAULT_STOP_WORDS)))
    return re.sub(r"\{\{(\w+)\}\}", lambda include: load_sql(include[1]).strip(), text)
