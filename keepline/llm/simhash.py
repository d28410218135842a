"""Detect near-duplicate documents with SimHash, which gives similar texts fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from keepline.llm.components import connected_components
from keepline.llm.frames import SideTable, document_key, wrap_with_document_key
from keepline.llm.hamming import link_fingerprints
from keepline.llm.texts import as_bytes, map_text_batches
from keepline.runtime import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if more than half of the shingles' XXH64 hashes have it set.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; duplicates are counted.
    A shorter text forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return map_text_batches(fingerprint_batch, text_col, pa.int64())


def group_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``document`` (the document key), ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each
    input row. Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the component, or null if all are null. ``is_first`` flags the
    component's representative document, including any duplicate rows of it. Texts with no words form a component
    like any other. Other columns are ignored, and the text is never shuffled.
    """
    fingerprints_df = checkpoint(
        documents_df.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    roots_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    with_root_df = SideTable(roots_df, "fingerprint").attach_to(fingerprints_df)
    members_df = checkpoint(
        with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    )

    representative = F.min(struct(isnull("document.doc_id"), "document"))["document"]
    components_df = members_df.groupBy("root").agg(
        representative.alias("first"), count("*").alias("n_rows")
    )
    representative_lookup = SideTable(
        components_df.filter(col("n_rows") > 1).drop("n_rows"), "root"
    )
    representative = coalesce("first", "document")
    return representative_lookup.attach_to(members_df).select(
        "document",
        "document.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == col("document")).alias("is_first"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component: the one with the smallest id, with all its columns."""
    counts_df = (
        group_near_duplicates(documents_df, shingle_words, max_distance)
        .groupBy("document", "is_first")
        .count()
    )
    duplicate_lookup = SideTable(
        counts_df.filter(~col("is_first") | (col("count") > 1)).drop("count"),
        "document",
    )
    flagged_df = duplicate_lookup.attach_to(wrap_with_document_key(documents_df))
    deduplicated_df = flagged_df.filter(col("is_first").isNull())
    if duplicate_lookup.rows.filter("is_first").count():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("is_first").dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
