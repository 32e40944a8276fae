"""Small test corpora. All texts, including the low-quality and malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm.tables import SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is", "for"]
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tor",
    "sé",
    "ul",
    "va",
    "bri",
    "dun",
    "ße",
    "ol",
    "pha",
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "document",
        "copies",
        "share",
        "size",
        "label",
        "node",
        "keep",
        "score",
    ),
    *(
        "quality",
        "features",
        "leaks",
        "text_hash",
        "position",
        "count",
        "col",
        "odd.name",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "Two  Words\n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here\x1cnor\x85there\N{LINE SEPARATOR}",
    "nul\0inside \N{BYTE ORDER MARK}marked ⛵ 👩‍👩‍👧 𝔘𝔫𝔦",
    "ÉCOLE İstanbul ΟΔΟΣ STRAßE e\N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON}.",
    "漢字とかなが続く文章です。한국어",
    "It's <|endoftext|> <|ENDOFTEXT|> they'RE 3.14, ok?! ... . ,",
    "windows\r\nline\r\nwindows\r\nline",
    "x" * 3_000,
    "la " * 500,
]


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences and paragraphs."""
    sentences = []
    while count:
        length = min(rng.randint(5, 18), count)
        sentences.append(
            " ".join(words(rng, length)).capitalize() + "." + rng.choice("   \n")
        )
        count -= length
    return "".join(sentences).rstrip()


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: symbol spam, all caps, a keyword list or one repeated word."""
    tokens = words(rng, count)
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%") * 3 for word in tokens),
            " ".join(word.upper() + "!!" for word in tokens),
            " | ".join(tokens),
            " ".join([tokens[0]] * count),
        ]
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text and extreme, null and duplicate ids."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-100),
        (2**63 - 1, prose(rng, 60_000)),
        (-(2**63), prose(rng, 30)),
        (None, prose(rng, 30)),
        (None, prose(rng, 35)),
        (None, None),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-7, prose(rng, 45)),
    ]


def make_labelled_corpus(size: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """Generate ``doc_id, text, quality`` rows, about 20% of them low quality."""
    rng = random.Random(seed)
    labels = [int(rng.random() > 0.2) for _ in range(size)]
    return [
        (doc_id, (prose if quality else junk)(rng, rng.randint(40, 300)), quality)
        for doc_id, quality in enumerate(labels)
    ]


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema; missing trailing columns are null."""
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with that name as its value."""
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet; tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
