"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, so at least one seed must match exactly. An
Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching runs only on the text around each hit.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keepline.llm.texts import as_bytes, map_text_batches


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int


# Names and standard wording of common licenses. Phrases one edit away from another license must match exactly.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "apache license version 2.0", 3),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by-nc", 0),
    LicenseNotice("cc-by-nc", "attribution-noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by-nd", 0),
    LicenseNotice("cc-by-nd", "attribution-noderivatives", 2),
    LicenseNotice("cc-by-sa", "cc by-sa", 0),
    LicenseNotice("cc-by-sa", "attribution-sharealike", 2),
    LicenseNotice("cc0", "cc0 1.0", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("gpl", "gnu gpl", 0),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 0),
    LicenseNotice("mit", "the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [("label", pa.string()), ("phrase", pa.string())]
    + [(name, pa.int64()) for name in ("edits", "first_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("notices", pa.list_(_SPAN_TYPE))]
)


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: LicenseNotice


def find_notices(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words`` and a ``notices`` array with every match of the given notices in each row's ``text``.

    Matching is on whole words and ignores ASCII case, punctuation and spacing. Matches are listed in text order,
    each with its ``label``, ``phrase``, ``edits``, ``first_word`` index, and ``start`` and ``end`` offsets in code
    points. All positions are zero-based. When matches of the same phrase overlap, a fuzzy match is dropped in
    favor of a closer or earlier one. A null text has no words and no notices. Existing columns with these two
    names are overwritten and all others are preserved. No shuffle is needed.
    """
    scanner = NoticeScanner(notices)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in as_bytes(texts)], _SCAN_RESULT_TYPE
        )

    scan_result = map_text_batches(scan_batch, "text", _SCAN_RESULT_TYPE)
    return documents.withColumns(
        {field.name: scan_result[field.name] for field in _SCAN_RESULT_TYPE}
    )


class NoticeScanner:
    """Finds license notices by exact seed search followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("there is no notice to look for")
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for label, phrase, max_edits in notices:
            notice = LicenseNotice(
                label, _normalize_text(phrase.encode())[0].strip(" "), max_edits
            )
            if not 0 <= max_edits < len(notice.phrase):
                raise ValueError(f"{phrase!r} can't be matched with {max_edits} errors")
            self._patterns[notice] = [
                regex.compile(
                    f"(?<= )(?:{regex.escape(notice.phrase)}){{e<={edits}}}(?= )"
                )
                for edits in range(max_edits + 1)
            ]
            seed_bounds = [
                len(notice.phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(seed_bounds):
                seed = notice.phrase[start:end]
                self._seeds.add_word(
                    seed,
                    [
                        *self._seeds.get(seed, []),
                        (label, notice.phrase, max_edits, end),
                    ],
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> dict:
        normalized, n_words = _normalize_text(text)
        candidates = {
            (LicenseNotice(*notice_fields), last_index + 1 - seed_end)
            for last_index, entries in self._seeds.iter(normalized)
            for *notice_fields, seed_end in entries
        }
        matches = {
            match
            for notice, start in candidates
            if (match := self._verify(normalized, notice, start))
        }
        spans = (
            _map_to_original_spans(text.decode(), normalized, _remove_overlaps(matches))
            if matches
            else ()
        )
        return {"n_words": n_words, "notices": list(spans)}

    def _verify(
        self, normalized: str, notice: LicenseNotice, start: int
    ) -> _Match | None:
        """Return the match with the fewest edits near ``start``, the offset where an exact match would begin."""
        margin = notice.max_edits + 1
        search_bounds = max(start - margin, 0), start + len(notice.phrase) + margin
        for edits, pattern in enumerate(self._patterns[notice]):
            if match := pattern.search(normalized, *search_bounds):
                return _Match(*match.span(), edits, notice)
        return None


def _normalize_text(text: bytes) -> tuple[str, int]:
    """Return the normalized words of ``text``, joined and padded with single spaces, and the word count."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode()} ", len(words)


def _remove_overlaps(matches: set[_Match]) -> list[_Match]:
    selected: list[_Match] = []
    for match in sorted(matches, key=lambda match: (match.notice, match)):
        if (
            not selected
            or selected[-1].notice != match.notice
            or selected[-1].end <= match.start
        ):
            selected.append(match)
        elif match.edits < selected[-1].edits:
            selected[-1] = match
        elif match.edits == 0:
            selected.append(match)
    return sorted(selected)


def _map_to_original_spans(
    text: str, normalized: str, matches: list[_Match]
) -> Iterator[dict]:
    """Map sorted ``matches`` in the normalized text to spans in the original text, using word indices."""
    first_word = 0
    normalized_offset = 1
    start = _WORD_PATTERN.search(text).start()
    for match in matches:
        n_skipped = normalized.count(" ", normalized_offset, match.start)
        first_word = first_word + n_skipped
        normalized_offset = match.start
        n_words = normalized.count(" ", match.start, match.end) + 1
        words = list(
            islice(_WORD_PATTERN.finditer(text, start), n_skipped, n_skipped + n_words)
        )
        start = words[0].start()
        span = {
            "edits": match.edits,
            "first_word": first_word,
            "start": start,
            "end": words[-1].end(),
        }
        yield {"label": match.notice.label, "phrase": match.notice.phrase, **span}
