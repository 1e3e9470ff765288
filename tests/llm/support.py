"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the transforms use for their own columns.
CONFLICTING_COLUMNS = (
    "key size group point cell rate words lines digest family anchor start score toxic count row"
    " tokens findings sections shard slot topic copies host rule verdict"
).split()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate deterministic text from synthetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "w" + "".join(chr(97 + int(digit)) for digit in str(n)) for n in word_ids
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"edit{seed}x{i}"][: rng.randrange(3)]
    return " ".join(words)


def make_corpus(spark, texts, partitions=3):
    """Build a documents DataFrame from (id, text) pairs or from texts, using their index as ID."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    return make_df(spark, DOCUMENT_SCHEMA, *rows).repartition(partitions)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï\u00a0cödé \U0001f600 İ \u212a a\x00b \x1c\x85\u2028 end\n",
    "x" * 70_000,
    "same " * 300,
    "tick tock " * 200,
    "line one\n\nline one\n \n \nline one\r\nline two",
]


def make_edge_case_corpus(spark):
    """Build a corpus with nulls in every column, a huge text, a duplicate row and a reused ID."""
    rows = [
        (doc_id, text, "en", "web", 5) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, generate_text(1, 150_000), None, "books", None),
        *[(21, generate_text(2, 40), "de", None, 200)] * 2,
        (22, generate_text(3, 60), "en", "web", 300),
        (22, generate_text(4, 25), "en", "web", 125),
        (None, generate_text(5, 30), "fr", "web", 150),
        (None, None, None, None, None),
    ]
    return make_df(spark, DOCUMENT_SCHEMA, *rows).repartition(2)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'theirs' as `{name}`" for name in CONFLICTING_COLUMNS]
    )


def collect_by_id(df, *columns):
    """Collect column values keyed by document ID. A single column is not wrapped in a tuple."""
    rows = df.select(
        "key.doc_id" if "key" in df.columns else "doc_id", *columns
    ).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
