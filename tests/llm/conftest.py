import random

import pyarrow.parquet as pq
import pytest

from footfall.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key size score kind start end position row copies node count item loose segment trains toxic
    weight threshold epochs target file shard _salt
""".split()


@pytest.fixture
def corpus(spark):
    """Build documents from (doc_id, text[, source]) rows, adding columns with conflicting names."""

    def create_documents(rows):
        schema = {"doc_id": "long", "text": "string", "source": "string"}
        schema |= dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
        padded_rows = [
            (*row, "web")[:3] + ("mine",) * len(CONFLICTING_COLUMN_NAMES)
            for row in rows
        ]
        return create_small_dataframe(spark, padded_rows, schema).repartition(3)

    return create_documents


@pytest.fixture
def prose():
    """Generate deterministic synthetic text with a given number of words."""
    rng = random.Random(7)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]

    def generate_text(n_words):
        return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))

    return generate_text


@pytest.fixture(scope="session")
def sample_texts(shop_data):
    table = pq.read_table(f"{shop_data}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
