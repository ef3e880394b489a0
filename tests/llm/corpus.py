"""Small test corpora. All text is synthetic."""

import random
from itertools import product

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
WORDS = [
    "".join(parts)
    for parts in product(*[["ka", "lo", "mé", "ri", "su", "tan", "ve"]] * 3)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a\x00b  ▁ 雲🙂 İß\u00a0x",
    "\n\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor",
    "component",
    "copy",
    "count",
    "draw",
    "fingerprint",
    "host",
    "ids",
    "label",
    "lines",
    "n",
    "n_lines",
    "path",
    "rate",
    "removed_blocks",
    "row",
    "score",
    "size",
    "vector",
    "_salt",
)


def prose(seed, n_words=40):
    """Generate a sentence of synthetic words that is unique to the seed."""
    return (
        " ".join(random.Random(str(seed)).choices(WORDS, k=n_words)).capitalize() + "."
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, source]) tuples."""
    records = [
        (i, text, None, *(rest or ["web"]), text and len(text) or 0)
        for i, text, *rest in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))
