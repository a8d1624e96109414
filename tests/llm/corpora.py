"""Synthetic text data and brute-force reference implementations for tests."""

import re
from functools import cache

import duckdb
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlake.llm.sqlspec import get_corpus_sql
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "no break and\x1cseparator\x00nul",
    "Zoé ZOÉ Zoé 소나무 🌲🌲 İß",
    "a  <|endoftext|> b\n\n\nit's 1,000.5",
]


def random_text(rng, n_words, vocab_size=5000):
    """Generate text from random synthetic words that belong to no real language."""
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def mutate_text(rng, text, n_changes):
    """Replace up to ``n_changes`` words in the text with random words."""
    words = text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs(spark, rows, *extra_columns):
    """Create a three-partition DataFrame of (id, text) pairs. Each extra column holds its name."""
    docs_df = create_df(spark, list(rows), "doc_id long, text string").repartition(3)
    return with_extra_columns(docs_df, *extra_columns)


def with_extra_columns(df, *names):
    return df.withColumns({name: F.lit(name) for name in names})


def assert_extra_columns_preserved(df, *names):
    assert [tuple(row) for row in df.select(*names).distinct().collect()] == [names]


@cache
def load_reference_tokenizer(path):
    return Tokenizer.from_file(path)


def reference_encode(path, text):
    """Encode the full text directly with the ``tokenizers`` library."""
    return load_reference_tokenizer(path).encode(text or "", add_special_tokens=False)


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def run_sql_specification(data_dir, table, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_corpus_sql(query)).to_arrow_table()
