"""Test exact and fuzzy matching of license notices. All typos are synthetic."""

import random
import re

import pytest

from keepline.llm.jobs import license_labels
from keepline.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    NoticeScanner,
    find_notices,
)
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    make_edge_case_rows,
    make_edge_case_texts,
    sort_rows,
    prose,
    collect_sorted_rows,
    write_corpus,
)
from tests.support import read_arrow_table

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_base_matches(text):
    words = split_words(text)
    ngrams = [
        (start, " ".join(words[start : start + n]))
        for n in (2, 3)
        for start in range(len(words) - n + 1)
    ]
    starts = [start for start, ngram in ngrams if ngram in BASE_PHRASES]
    labels = {BASE_PHRASES[ngram] for _, ngram in ngrams if ngram in BASE_PHRASES}
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(labels)),
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_notice_spans(text, notices=LICENSE_NOTICES):
    matches = NoticeScanner(notices).scan(text.encode())["notices"]
    return [
        (
            match["label"],
            match["edits"],
            match["first_word"],
            text[match["start"] : match["end"]],
        )
        for match in matches
    ]


def test_span_offsets_refer_to_original_text():
    text = "  Zoë \N{GRINNING FACE}: ALL  rigths\nReserved! See the (General) Public Licence; CC-BY-NC, cc by cc by."
    assert find_notice_spans(text) == [
        ("reserved", 2, 2, "ALL  rigths\nReserved"),
        ("gpl", 1, 7, "General) Public Licence"),
        ("cc-by", 0, 10, "CC-BY"),
        ("cc-by-nc", 0, 10, "CC-BY-NC"),
        ("cc-by", 0, 13, "cc by"),
        ("cc-by", 0, 15, "cc by"),
    ]


def test_ignores_partial_words_and_phrases_beyond_max_edit_distance():
    assert (
        find_notice_spans(
            "acc by, cc bye, submit license, all flights preserved, general public silence"
        )
        == []
    )


def test_seed_based_search_matches_brute_force():
    rng = random.Random(1)
    notice = LicenseNotice("reserved", "all rights reserved", 2)
    for _ in range(300):
        mutated_chars = list(notice.phrase)
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(mutated_chars))
            mutated_chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", "é", " ", "r"]
            )
        text = f"so al {''.join(mutated_chars)} d end"
        words = split_words(text)
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [edits for _, edits, _, _ in find_notice_spans(text, [notice])] == (
            [min_distance] if min_distance <= 2 else []
        ), text


def test_phrase_length_must_exceed_max_edit_distance():
    with pytest.raises(ValueError, match="errors"):
        NoticeScanner([LicenseNotice("x", "gpl", 3)])


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, f"{prose(3, 60_000)} All rights reserved.")]
    result_df = find_notices(make_documents(spark, rows, clashing=True)).selectExpr(
        "*", "notices.first_word"
    )
    expected = [
        (doc_id, len(split_words(text)), [60_000] * ("rights" in (text or "")), "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "first_word", "score"
    ) == sort_rows(expected)
    assert find_notices(make_documents(spark, [])).count() == 0


def test_job_counts_exact_base_phrases_and_adds_fuzzy_labels(
    spark, medium_dir, tmp_path
):
    texts = [
        "Al rights reserved. The MIT licence",
        "cc by_cc`by",
        *make_edge_case_texts(),
    ]
    texts += read_arrow_table(medium_dir, "documents")["text"].to_pylist()
    result_df = license_labels(
        spark,
        write_corpus(spark, tmp_path, documents=make_documents(spark, texts).collect()),
    )
    expected = [
        (doc_id, *reference_base_matches(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, *result_df.columns[:6]) == sort_rows(expected)
    assert collect_sorted_rows(
        result_df.filter("doc_id < 3"), "doc_id", "labels", "score"
    ) == [
        (0, "mit,reserved", pytest.approx(18 / 19)),
        (1, "cc-by", 1.0),
        (2, "", 0.0),
    ]
