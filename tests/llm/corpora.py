"""Small test corpora. All text here is synthetic, including the low-quality documents and benchmark items."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_arrow_table

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    kept spans others doc_key key data size shard slot fingerprint line place tokens words sections score ids n_words
    n_tokens n_removed document range count start end held_out characters staying
""".split() + ["odd.name"]

# Stop words for each synthetic language, and the syllables used to generate its other words.
LANGUAGES = {
    "aa": ("the of and to in is it", "th er on an re ed nd ha at en es ing ly sh wh"),
    "bb": (
        "der und zu von mit im auf",
        "sch ung keit ge be ch tz pf ä ö ü ver lich au",
    ),
    "cc": ("и в не на что по из", "ст но то ен ов ни ра во ко ро пр ли ый ая"),
}


@dataclass(frozen=True)
class Corpus:
    """A data folder and the rows of its documents and benchmark tables."""

    folder: str
    docs: list[dict]
    items: list[dict]

    @classmethod
    def read(cls, folder: str) -> Corpus:
        tables = (
            pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in ("documents", "benchmark")
        )
        return cls(folder, *tables)

    @classmethod
    def write(cls, folder: Path, docs: list[dict], items: list[dict]) -> Corpus:
        table = pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA)
        for name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(name, pa.array([name] * len(docs), pa.string()))
        pq.write_table(table, folder / "documents.parquet")
        pq.write_table(
            pa.Table.from_pylist(items, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
        )
        return cls.read(str(folder))

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query against the documents and benchmark tables."""
        with duckdb.connect() as conn:
            for name in ("documents", "benchmark"):
                conn.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
            return conn.sql(query).to_arrow_table()

    @property
    def texts(self) -> list[tuple[int | None, str]]:
        """The (doc_id, text) pair of each document, with null text replaced by an empty string."""
        return [(doc["doc_id"], doc["text"] or "") for doc in self.docs]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate a single line of random sentences in a synthetic language."""
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    words = []
    for _ in range(n_words):
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(["", ",", "."], [86, 6, 8])[0]
        )
    return " ".join(words)


def odd_corpus(folder: Path) -> Corpus:
    """Write an edge-case corpus with duplicates, contamination, low-quality text, and null, empty and extreme values."""
    rng = random.Random(7)
    items = [generate_text(rng, 25) for _ in range(11)] + [
        "Zebra-crossing, 42!",
        "",
        None,
        "?!",
    ]
    passage = generate_text(rng, 70)
    footer = generate_text(rng, 14)
    labelled = [
        (
            "\n".join(
                generate_text(rng, rng.randint(12, 60), lang)
                for _ in range(rng.randint(2, 5))
            ),
            lang,
        )
        for lang in ["aa"] * 30 + ["bb"] * 15 + ["cc"] * 15
    ]
    long_line = generate_text(rng, 900)
    texts = [
        *(
            None,
            None,
            "",
            " ",
            "\n\n",
            "x",
            "two words",
            "123 456 !!",
            "\0\0\0",
            "́",
            "▁ ▁▁a▁ b",
            "漢字だけの文",
        ),
        *(
            labelled[0][0],
            labelled[0][0],
            labelled[1][0].upper(),
            labelled[2][0] + " more",
            "ΟΔΟΣ İstanbul ẞ 🙂﻿",
        ),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}\n\n{footer}\r\n"
            for _ in range(6)
        ),
        *(f"{generate_text(rng, 30)}\n{footer} page{i}" for i in range(12)),
        *(
            f"{generate_text(rng, 20)} {items[i]} {generate_text(rng, 20)} {items[10].upper()}"
            for i in (0, 2, 9)
        ),
        *(
            items[1],
            " ".join(items[3].split()[:9]),
            " ".join(items[3].split()[9:]),
            "a ZEBRA crossing\t42",
        ),
        *(
            long_line,
            long_line.replace(" of ", " by "),
            "a" * 3000,
            " " * 700 + "x",
            "ab " * 900,
            "é" * 150,
        ),
        *(
            "tab\tand\x0bfeed\x0cand\x1cno\xa0break it's <|endoftext|> <s>",
            "same\nsame\n \nsame\n ",
        ),
        " ".join(f"{word}###" for word in generate_text(rng, 80).split()),
        "\n".join(generate_text(rng, 50) for _ in range(400)),
    ]
    docs = [
        dict(
            doc_id=i - 3,
            text=text,
            lang=lang,
            source=lang,
            n_chars=None if text is None else len(text),
        )
        for i, (text, lang) in enumerate(
            labelled + [(text, None) for text in texts] + [(None, "aa")]
        )
    ]
    docs += [
        docs[5],
        docs[5],
        {**docs[6], "text": generate_text(rng, 40)},
        {"text": generate_text(rng, 40)},
        {},
        {},
    ]
    docs += [
        {"doc_id": 2**63 - 1, "text": generate_text(rng, 40)},
        {"doc_id": -(2**63), "text": generate_text(rng, 40)},
    ]
    rng.shuffle(docs)
    item_rows = [{"item_id": i, "text": text} for i, text in enumerate(items)]
    return Corpus.write(
        folder,
        docs,
        [*item_rows, item_rows[0], {"item_id": 99, "text": items[2]}, {"text": footer}],
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang}
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def row_multiset(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over ``columns`` (all columns by default)."""
    table = to_arrow_table(table)
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
