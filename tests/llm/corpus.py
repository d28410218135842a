"""Helpers for building small test corpora. All clean, toxic, low-quality and corrupted text is synthetic."""

import random
import re
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import pyarrow.parquet as pq

from keepline.llm.tables import TABLE_SCHEMAS
from keepline.runtime import create_local_dataframe

INSULTS = ("dimwit", "numbskull", "halfwit", "blockhead")
_SYLLABLES = "ba ko li mu ne ra si to vé wu zü an".split()

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = """
    document row rejected fingerprint root first is_first count score threshold flagged label words template key start
    width length ids piece rank run offset sequence_id shard slot group size n_words notices n_tokens _part _first _salt
""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


@cache
def _build_vocabulary():
    words = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(_SYLLABLES, repeat=length)
    ]
    return words, list(accumulate(1 / (rank + 8) for rank in range(len(words))))


def prose(seed, n_words=120):
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    rng, (vocabulary, weights) = random.Random(seed), _build_vocabulary()
    words = rng.choices(vocabulary, cum_weights=weights, k=n_words)
    sentences = [
        " ".join(words[start : start + 11]).capitalize()
        for start in range(0, n_words, 11)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_toxic_text(seed, n_words=120):
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def junk(seed):
    words = prose(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:5] for _ in range(30)),
    ]
    return variants[seed % len(variants)]


def make_edge_case_texts():
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  Words",
        " three\twords\nonly ",
        "ÉCOLE école İstanbul ß \N{GRINNING FACE} 漢字かな e\N{COMBINING ACUTE ACCENT}",
        "no\N{NO-BREAK SPACE}break\N{EM SPACE} \x1c\x85 nul\x00byte \N{LINE SEPARATOR}\n\n\n",
        "it's we'll 1,234.5 <b>#$%&|*</b>  <|endoftext|>   ",
        "same line\nsame line\n\n\nsame line\r\nother",
        "a b c d e " * 40,
        "x" * 30_000,
    ]


def make_edge_case_rows(n_long_words=60_000):
    """Return (id, text) pairs that include a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate(
            [*make_edge_case_texts(), prose(1), prose(2), prose(3, n_long_words)],
            start=-2,
        )
    )
    return [
        *rows,
        (50, prose(4)),
        (50, prose(4)),
        (50, prose(5)),
        (None, prose(6)),
        (None, None),
    ]


def make_documents(spark, rows, clashing=False):
    """Build a ``documents`` DataFrame from texts or (id, text) pairs, adding ``COLLIDING_COLUMNS`` if ``clashing``."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, "en" if text else None, None, text and len(text) or None)
        for doc_id, text in pairs
    ]
    df = create_local_dataframe(spark, records, TABLE_SCHEMAS["documents"]).coalesce(3)
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS if clashing)
    )


def write_corpus(spark, output_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            create_local_dataframe(spark, rows, TABLE_SCHEMAS[name]).toArrow(),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
