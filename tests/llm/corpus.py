"""Small test corpora. All words, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from neighborframe.operators.small import create_local_df

TOXIC_WORDS = ("grobnik", "zarfle", "quillop")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "text_key",
    "count",
    "size",
    "shard",
    "bucket",
    "kept",
    "gram",
    "rate",
)


class TextGenerator(random.Random):
    """Generates random text from a language's syllables."""

    def words(self, count, syllables="ka lo mi nu re ta vo pe si du".split()):
        return [
            "".join(self.choices(syllables, k=self.randint(1, 3))) for _ in range(count)
        ]

    def prose(self, count, *syllables):
        return " ".join(self.words(count, *syllables))

    def edited(self, text, num_edits):
        words = text.split()
        for position in self.sample(range(len(words)), num_edits):
            words[position] = f"x{self.randrange(10**6)}"
        return " ".join(words)

    def insulting(self, count):
        words = self.words(count)
        words.insert(self.randrange(count), self.choice(TOXIC_WORDS))
        return " ".join(words)


def documents(spark, rows, extra_schema=""):
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and ``CONFLICTING_COLUMNS``."""
    df = create_local_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
