"""Helpers for building small test corpora. All texts, insults and PII are synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_arrow_table

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "row amount range total rank score label lot size id fingerprint component leader shard block vector "
    "copies target found coded redacted document predicted held_out"
).split()

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO",
    "é\U0001f9ff\0▁ İß 中文\r\n",
    "x" * 300_000,
    "ab " * 100_000,
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` random pseudo-words, grouped into sentences."""
    syllables = "ba ko mi ru sel tan vo ze lim pra".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` and a column with a dotted name, each set to its own name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*CONFLICTING_COLUMNS, "a.b")
            if name not in df.columns
        }
    )


def odd_corpus() -> dict[str, list[dict]]:
    """Build edge-case tables with unique IDs, covering nulls, long texts, duplicates and ties."""
    rng = Random(7)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(120)]
    labels = [
        {"doc_id": n, "quality": int(n % 4 > 0), "toxic": int(n % 4 == 1)}
        for n in range(120)
    ]
    texts[0::4] = [text.replace(" ", " | ") for text in texts[0::4]]
    texts[1::4] = [text + " You dolt, you numbskull." for text in texts[1::4]]
    long_text = generate_text(rng, 3000)
    texts += [
        *EDGE_CASE_TEXTS,
        None,
        *[texts[2]] * 60,
        *(f"{long_text} {index}" for index in range(20)),
    ]
    texts += [
        "Mail a.b@c.example, call +1 (202) 555-0147, pay 4111 1111 1111 1111 from 192.0.2.1. Ask Dr. Okoro."
    ]
    sources = [None, "", "hot", "hot", "hot", "Z", "é", "\U0001f9ff", "￿"]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rng.choice(sources),
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in enumerate(texts)
    ]
    documents += [
        {"doc_id": -5, "text": texts[3]},
        {"doc_id": 2**62, "text": "", "source": "wordless"},
    ]
    labels += [
        {"doc_id": 120},
        {"doc_id": 121, "quality": 7, "toxic": -1},
        {"doc_id": 9999, "quality": 1, "toxic": 1},
    ]

    vectors = [
        [rng.gauss(0, rng.choice((0.1, 0.3))) for _ in range(8)] for _ in range(150)
    ]
    vectors += [vectors[0]] * 60 + [
        None,
        [0.0] * 8,
        [None] * 8,
        [float("nan")] * 8,
        [float("-inf")] + [1.0] * 7,
    ] * 21
    embeddings = [
        {"vec_id": index - 100, "embedding": vector}
        for index, vector in enumerate(vectors)
    ]
    embeddings.append({"vec_id": 1000, "embedding": [0.0] * 8})
    return {"documents": documents, "labels": labels, "embeddings": embeddings}


def write_corpus(output_dir: Path, **tables: list[dict]) -> Path:
    """Write the corpus tables with ``CONFLICTING_COLUMNS`` added. Omitted tables are written empty."""
    extra_columns = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema + extra_columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def read_stored_rows(input_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table without Spark, sorted by the first column."""
    rows = (
        pq.read_table(input_dir / f"{table_name}.parquet", columns=list(columns))
        .sort_by(columns[0])
        .to_pylist()
    )
    return [tuple(row.values()) for row in rows]
