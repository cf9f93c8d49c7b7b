"""Small test corpora. All texts and vectors, including the insults, are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "  Leading and   TRAILING spaces \n\n",
    "It's, they'RE; we'll: don't!? 's a.'t 'll'll",
    "<|endoftext|>",
    "a <|endoftext|> b<|startoftext|><|endoftext|>.  <|ENDOFTEXT|> <|endoftext",
    "no  break   em　 \u0085 next \n  \x1c \x1f x᠎  y​  z",
    "é a ́ ≮ İstanbul ΟΔΟΣ. ẞ Å 각",
    "日本語のテキスト。 中文 😀😀 👩‍👩‍👧 ١٢٣ ½ 3.14159 1,000",
    "nul\x00 byte\x00\x00 \x7f �",
    "a" * 1001,
    "=" * 333 + "ab" * 200 + "\n" * 70,
]
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "se", "po"],
    "bb": ["sch", "ung", "ber", "keit", "ach", "zu", "ö", "ein"],
    "cc": ["жи", "ву", "до", "ра", "не", "ко", "ст", "ля"],
}
INSULTS = ["blockhead", "nitwit", "dullard", "numbskull"]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "ids",
    "n_tokens",
    "fingerprint",
    "start",
    "row",
    "group",
    "band",
    "slot",
    "id",
    "vector",
]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def generate_text(rng, num_words, language="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def insert_insults(rng, text, count=3):
    words = text.split()
    for insult in rng.sample(INSULTS, count):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_mixed_documents(count=60):
    """Return (doc_id, text) rows: edge cases, prose, a very long text, a duplicate row, a reused id and a null id."""
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 90), rng.choice(list(SYLLABLES)))
        for _ in range(count)
    ]
    rows = list(
        zip(
            rng.sample(range(-50, 5000), len(texts) + 1),
            [*texts, generate_text(rng, 30_000)],
        )
    )
    return [*rows, rows[20], (rows[21][0], "another text"), (None, "no id")]


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def min_reachable_ids(ids, adjacency):
    """Return the smallest non-null id reachable from each node of a boolean adjacency matrix."""
    closure = adjacency | np.eye(len(ids), dtype=bool)
    while ((expanded := closure.astype(np.float32) @ closure > 0) != closure).any():
        closure = expanded
    return [
        min(
            (ids[node] for node in np.flatnonzero(row) if ids[node] is not None),
            default=None,
        )
        for row in closure
    ]
