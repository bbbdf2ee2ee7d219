"""Text cleaning: strip diacritics, tokenize, remove stop words, stem.

The resulting tokens, in their original order, are a text's *cleaned words*. Punctuation tokens
count as words, case is preserved, and stop words are only removed before stemming.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from mirqam.columns import CLEANED_TEXT, NORMALIZED_TEXT
from mirqam.functions.expressions import with_pushdown_barrier
from mirqam.functions.lexicon import DEFAULT_STOP_WORDS
from mirqam.functions.morphology import full_affix_stems
from mirqam.functions.stemming import light_stems
from mirqam.functions.text import (
    drop_stop_words,
    is_word_token,
    split_on_spaces,
    strip_diacritics,
    tokenize,
)
from mirqam.operators.skew import join_skewed, unique_column_name
from mirqam.sources.filesystem import table_digest
from mirqam.sources.scratch import materialize

STEMMERS = {"light": light_stems, "full": full_affix_stems}

# Stop word lists within these limits are inlined in the query plan.
MAX_INLINE_STOP_WORDS = 10_000
MAX_INLINE_WORD_LENGTH = 1_000


@dataclass(frozen=True)
class Cleaner:
    """Text cleaner configured with stop words and a stemmer.

    An in-memory stop word list is applied per row, without a shuffle. A single-column DataFrame
    of any size is applied with a join and gives the same result. ``from_table`` picks the strategy.
    """

    stop_words: Sequence[str] | DataFrame = DEFAULT_STOP_WORDS
    stemmer: str = "light"

    def __post_init__(self) -> None:
        if self.stemmer not in STEMMERS:
            raise ValueError(
                f"unknown stemmer {self.stemmer!r}; choose from {sorted(STEMMERS)}"
            )

    @classmethod
    def from_table(cls, stop_words: DataFrame, stemmer: str = "light") -> Cleaner:
        """Create a cleaner from the stop words in a table's first column, without normalization."""
        words_df = stop_words.select(stop_words[0].alias("word")).dropna()
        inlinable_word = when(length("word") <= MAX_INLINE_WORD_LENGTH, col("word"))
        for candidates_df in (words_df, words_df.distinct()):
            words = [
                row[0]
                for row in candidates_df.select(inlinable_word).take(
                    MAX_INLINE_STOP_WORDS + 1
                )
            ]
            if len(words) <= MAX_INLINE_STOP_WORDS and None not in words:
                return cls(tuple(sorted(set(words))), stemmer)
        return cls(words_df, stemmer)

    def digest(self) -> str:
        """Return a fingerprint of the stemmer and the set of stop words."""
        if isinstance(self.stop_words, DataFrame):
            return f"{self.stemmer}:{table_digest(self.stop_words.distinct())}"
        words_json = json.dumps(sorted(set(self.stop_words)))
        return f"{self.stemmer}:{hashlib.sha256(words_json.encode()).hexdigest()}"

    def without_stop_words(
        self, df: DataFrame, tokens: Column, output_col: str
    ) -> DataFrame:
        """Add a column containing the ``tokens`` array with stop words removed."""
        df, filtered_tokens = self._kept(df, tokens, output_col)
        return df.withColumn(output_col, filtered_tokens)

    def stems(self, tokens: Column) -> Column:
        """Stem an array of tokens."""
        return STEMMERS[self.stemmer](tokens)

    def with_words(
        self, df: DataFrame, text: str, output_col: str = "words"
    ) -> DataFrame:
        """Add an array column of cleaned words. Null text yields an empty array."""
        df, filtered_tokens = self._kept(df, tokenize(text), output_col)
        return df.withColumn(
            output_col, with_pushdown_barrier(self.stems(filtered_tokens))
        )

    def with_cleaned_text(
        self, df: DataFrame, text: str, output_col: str = CLEANED_TEXT
    ) -> DataFrame:
        """Add a column of cleaned words joined by single spaces, or ``''`` if there are none."""
        df, filtered_tokens = self._kept(df, tokenize(text), output_col)
        return df.withColumn(
            output_col,
            with_pushdown_barrier(concat_ws(" ", self.stems(filtered_tokens))),
        )

    def with_has_words(
        self, df: DataFrame, text: str, output_col: str = "has_words"
    ) -> DataFrame:
        """Flag texts that have a cleaned word. With inline stop words, stop at the first match."""
        if isinstance(self.stop_words, DataFrame):
            filtered_df = self.without_stop_words(df, tokenize(text), output_col)
            return filtered_df.withColumn(output_col, size(output_col) > 0)

        def has_word(chunk: Column) -> Column:
            return size(drop_stop_words(tokenize(chunk), self.stop_words)) > 0

        return df.withColumn(output_col, exists(split_on_spaces(text), has_word))

    def _kept(
        self, df: DataFrame, tokens: Column, temp_col: str
    ) -> tuple[DataFrame, Column]:
        """Return a DataFrame and an expression for its non-stop tokens. May write ``temp_col``."""
        if isinstance(self.stop_words, DataFrame):
            return _anti_join_tokens(df, tokens, self.stop_words, temp_col), col(
                temp_col
            )
        return df, drop_stop_words(tokens, self.stop_words)


def clean_corpus(corpus_df: DataFrame, text: str, cleaner: Cleaner) -> DataFrame:
    """Append the normalized (diacritics stripped) and cleaned text columns."""
    normalized_df = corpus_df.withColumn(
        NORMALIZED_TEXT, strip_diacritics(col(text).cast("string"))
    )
    return cleaner.with_cleaned_text(normalized_df, NORMALIZED_TEXT)


def explode_tokens(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """Return one ``(*keep, position, token, is_word)`` row per token, with 0-based positions."""
    tokens_df = df.select(*keep, posexplode(tokenize(text)).alias("position", "token"))
    return tokens_df.withColumn("is_word", is_word_token(col("token")))


def _anti_join_tokens(
    df: DataFrame, tokens: Column, stop_words: DataFrame, output_col: str
) -> DataFrame:
    """Find each row's stop words with a join, then filter them out of its token array.

    To avoid skew from common tokens or duplicate texts, only distinct tokens are joined to the
    stop words, frequent stop words are broadcast, and matches are joined back on a unique row ID.
    """
    row_id_col = unique_column_name("row", df)
    indexed_df = df.withColumns(
        {output_col: tokens, row_id_col: monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "tokens")
    tokens_df = indexed_df.select(
        row_id_col, explode(array_distinct(output_col)).alias("token")
    )
    stop_flags_df = stop_words.toDF("token").distinct().withColumn("is_stop", lit(True))
    lookup_df = tokens_df.groupBy("token").count().join(stop_flags_df, "token", "left")
    flagged_df = join_skewed(
        tokens_df, materialize(lookup_df, "stop-statuses"), "token", weight="count"
    )
    stop_words_col = unique_column_name("stops", df)
    matches_df = (
        flagged_df.filter("is_stop")
        .groupBy(row_id_col)
        .agg(collect_list("token").alias(stop_words_col))
    )
    filtered_tokens = F.filter(
        output_col,
        lambda token: ~array_contains(coalesce(stop_words_col, array()), token),
    )
    joined_df = indexed_df.join(matches_df, row_id_col, "left")
    return joined_df.withColumn(output_col, coalesce(filtered_tokens, array())).drop(
        row_id_col, stop_words_col
    )
