"""Test detection of verbatim and re-parameterised benchmark leaks. All questions are synthetic."""

import re

import pytest

from keepline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    with_templates,
)
from keepline.llm.jobs import benchmark_leaks
from keepline.llm.tables import TABLE_SCHEMAS
from keepline.runtime import create_local_dataframe
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import get_physical_plan, read_arrow_table

QUESTION_TEMPLATE = "{a} walks {n} {unit} with {b}, and then {a} walks {n} {unit} more without {b}. How far did {a} go?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Mia", b="Omar", n=5, unit="km")


def make_benchmark(spark, *texts):
    return create_local_dataframe(spark, enumerate(texts), TABLE_SCHEMAS["benchmark"])


def embed_in_prose(passage, seed=0):
    return f"{prose(seed)} {passage} {prose(seed + 1)}"


def test_numbers_names_and_units_become_typed_slots(spark):
    (row,) = with_templates(
        make_documents(spark, ["Zoë paid $1,250.50 for twelve GREEN apples in 3 days."])
    ).collect()
    assert (
        " ".join(row.template)
        == "<name> paid <number> for <number> green apples in <number> <unit>"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1, 1000, 2**25])
def test_detects_verbatim_reformatted_and_reparameterised_copies(
    spark, configure, as_if_large, max_broadcast_bytes
):
    configure("spark.keepline.maxBroadcastBytes", max_broadcast_bytes)
    reparameterised = QUESTION_TEMPLATE.format(
        a="Lena", b="Tom", n="twelve", unit="miles"
    )
    contaminated = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.upper(),
        re.sub(r"\W+", " \n", BENCHMARK_ITEM),
        reparameterised,
    ]
    clean = [
        "Mia walks 5 km with Omar.",
        "Lena rides 3 miles with Tom, but later Lena runs 2 miles back to Tom.",
    ]
    texts = [
        embed_in_prose(passage, seed)
        for seed, passage in enumerate(contaminated + clean)
    ]
    leaks = {
        row.doc_id: row
        for row in find_leaks(
            make_documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEM)
        ).collect()
    }
    assert {doc_id: leak.coverage for doc_id, leak in leaks.items()} == dict.fromkeys(
        range(5), 1.0
    )
    assert leaks[0].substitutions == []
    assert leaks[4].substitutions == [
        ("<name>", "mia", "lena"),
        ("<name>", "omar", "tom"),
        ("<number>", "5", "twelve"),
        ("<unit>", "km", "miles"),
    ]


def test_same_template_with_inconsistent_slots_is_not_a_leak(spark):
    inconsistent_texts = [
        "Ann walks 2 km with Bob, and then Cal walks 9 feet more without Dee. How far did Eve go?",
        QUESTION_TEMPLATE.format(a="Ann", b="Ann", n=5, unit="km"),
    ]
    two_copies = " ".join(
        QUESTION_TEMPLATE.format(a=a, b=b, n=7, unit="m")
        for a, b in (("Ann", "Bob"), ("Bob", "Ann"))
    )
    assert collect_sorted_rows(
        find_leaks(
            make_documents(spark, [*inconsistent_texts, two_copies]),
            make_benchmark(spark, BENCHMARK_ITEM),
        ),
        "doc_id",
    ) == [(2,)]


def test_detects_long_excerpts_and_edited_copies_but_not_short_excerpts(spark):
    words = prose(7, 60).split()
    texts = [
        " ".join(excerpt)
        for excerpt in (words[12:25], words[12:24], [*words[:30], "extra", *words[32:]])
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, " ".join(words))
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "matched_tokens") == [
        (0, 13),
        (2, 58),
    ]


def test_short_and_numeric_items_require_near_exact_match(spark):
    benchmark = make_benchmark(
        spark,
        "what is the capital of Peru",
        "1 1 2 3 5 8 13 21 34",
        "far too short",
        None,
    )
    texts = [
        "So what is the capital of Chad?",
        "1, 1, 2, 3, 5, 8, 13, 21, 34",
        "7 7 6 5 4 3 2 1 0",
        "far too short",
    ]
    assert collect_sorted_rows(
        find_leaks(make_documents(spark, texts), benchmark), "doc_id", "item_id"
    ) == [(0, 0), (1, 1)]


def test_slot_heavy_items_match_reparameterised_copies_without_false_positives(spark):
    copies = {
        "What is 15 percent of 240 dollars?": [
            "What is 20 percent of 350 dollars?",
            "What Is 15 Percent Of 240 Dollars",
        ],
        "Convert 5 miles and 300 yards to km": [
            "Convert 7 miles and 20 yards to km",
            "Convert six feet and 2 inches to cm",
        ],
        "Mia gave Omar 5 dollars and Lena 7 dollars": [
            "Ann gave Bob 3 euros and Cal 9 euros"
        ],
        "Add 3 hours 20 minutes 15 seconds": ["Add four hours 10 minutes 55 seconds"],
        "Who is Ada Mae Quill?": [],
    }
    contaminated = [
        (item_id, copy)
        for item_id, item_copies in enumerate(copies.values())
        for copy in item_copies
    ]
    clean = [
        "This is New York City",
        "Ann gave Ann 3 euros and Ann 9 miles",
        "Run 3 km 20 m 15 cm",
    ]
    texts = [
        embed_in_prose(passage, seed)
        for seed, passage in enumerate([copy for _, copy in contaminated] + clean)
    ]
    actual = collect_sorted_rows(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, *copies)),
        "doc_id",
        "item_id",
        "coverage",
    )
    assert actual == [
        (doc_id, item_id, 1.0) for doc_id, (item_id, _) in enumerate(contaminated)
    ]


def test_marks_every_edge_case_row_and_preserves_columns(spark):
    contaminated = [
        (50, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (60, BENCHMARK_ITEM),
        (60, BENCHMARK_ITEM),
        (61, f"{prose(3, 60_000)} {BENCHMARK_ITEM}"),
    ]
    corpus = make_documents(spark, make_edge_case_rows() + contaminated, clashing=True)
    benchmark = make_benchmark(spark, BENCHMARK_ITEM, BENCHMARK_ITEM, "")
    expected = [(doc_id, False, 0, None) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, True, 2, 0) for doc_id, _ in contaminated
    ]
    marked_df = mark_contaminated(corpus, benchmark.union(benchmark))
    assert collect_sorted_rows(
        marked_df, "doc_id", "contaminated", "n_items", "item_id"
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        drop_contaminated(corpus, benchmark), "*"
    ) == collect_sorted_rows(
        make_documents(spark, make_edge_case_rows(), clashing=True), "*"
    )


def test_handles_empty_tables(spark):
    assert (
        mark_contaminated(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEM)
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        mark_contaminated(
            make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark)
        ),
        "contaminated",
    ) == [(False,)]


def test_plan_uses_broadcast_hash_join_without_python_udfs(spark):
    plan = get_physical_plan(
        find_leaks(
            make_documents(spark, [BENCHMARK_ITEM]),
            make_benchmark(spark, BENCHMARK_ITEM),
        )
    )
    assert "BroadcastHashJoin" in plan and plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Pandas|Arrow|NestedLoop|Cartesian", plan)


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        text.upper()
        for text in read_arrow_table(medium_dir, "benchmark")["text"].to_pylist()
    ]
    rows = read_arrow_table(medium_dir, "documents").to_pylist()
    expected = [
        (row["doc_id"], any(item in row["text"].upper() for item in items))
        for row in rows
    ]
    assert collect_sorted_rows(
        benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)
