"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren sta vu po del an thi ber ex qui on é ß".split()
_COMMON_WORDS = "the of and to in a is that".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row label score rank size count group band key start stop length ids bytes cuts rest "
    "right_doc_id component_id first weight before queue verdict rule host vector norm"
).split()

# Invented words used as placeholders for toxic language.
INSULTS = ("grobnak", "zwifflehead", "dunkwit", "ÿolch")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "It's   spaced\n\n  out , isn't it?  \u00a0 \u2003x \u0085y\x1c z \x00 ",
    "İstanbul ΟΔΟΣ. Straße, e\u0301 \u0301x 日本語。 テスト 🙂🙂 12345 3.14,15",
    "before <|endoftext|> after<|startoftext|>.",
    "a" * 3001 + " " * 70 + "." * 500 + "ab" * 400,
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words formatted as sentences and lines."""
    parts, is_sentence_start = [], True
    for word in random_words(rng, count):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(parts).strip()


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, menu-like or repetitive."""
    corrupt_word = rng.choice(
        [
            lambda w: f"{w.upper()}!!",
            "{}#$%".format,
            "{} |".format,
            "{0} {0} {0}".format,
        ]
    )
    return " ".join(map(corrupt_word, random_words(rng, count)))


def with_insults(rng: random.Random, count: int) -> str:
    words = prose(rng, count).split(" ")
    for insult in rng.choices(INSULTS, k=rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random single-word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], random_words(rng, 1), [words[i], *random_words(rng, 1)]]
        )
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (*row, "web")[:3] + (None, None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(
        spark,
        full_rows,
        "doc_id long, text string, source string, lang string, n_chars long",
    )


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
