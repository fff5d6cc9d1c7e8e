"""Test benchmark decontamination on injected leaks and against a brute-force search. All questions are synthetic."""

import re
from collections import Counter

from gatewind.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from gatewind.llm.queries import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_shared_data_dir, values

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market, and then {1} carries the basket for {3} {4} back to the farm. "
    "How much farther than {1} did {0} walk?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 7, "km")
SHORT_BENCHMARK_ITEM = "which river flows through both capitals"
BENCHMARK_ITEMS = [
    (7, BENCHMARK_ITEM),
    (7, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (3, SHORT_BENCHMARK_ITEM),
    (4, "yes or no"),
    (5, None),
    (6, ""),
    (None, generate_text(50, 5_000)),
]


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


def test_flags_injected_leaks_but_not_near_misses(spark):
    uncontaminated = (False, 0, None, False)
    cases = {
        BENCHMARK_ITEM: (True, 2, 7, False),
        BENCHMARK_ITEM.upper(): (True, 2, 7, False),
        BENCHMARK_ITEM.lower()
        .replace(" ", " \n* ")
        .replace(",", ""): (True, 2, 7, False),
        BENCHMARK_ITEM.replace("carries the", "slowly takes her"): (True, 2, 7, False),
        " ".join(BENCHMARK_ITEM.split()[:13]): (True, 2, 7, False),
        QUESTION_TEMPLATE.format("Priya", "Omar", "3.5", "two", "miles"): (
            True,
            2,
            7,
            True,
        ),
        QUESTION_TEMPLATE.format("Alice", "Bob", 40, 9, "km").lower(): (
            True,
            2,
            7,
            True,
        ),
        SHORT_BENCHMARK_ITEM: (True, 1, 3, False),
        " ".join(generate_text(50, 5_000).split()[4_000:4_020]): (True, 1, None, False),
        # Same wording, but with four distinct names or only one instead of two.
        QUESTION_TEMPLATE.replace("{1} did {0}", "Ken did Mia").format(
            "Priya", "Omar", 3, 2, "miles"
        ): uncontaminated,
        QUESTION_TEMPLATE.format("Omar", "Omar", 3, 3, "miles"): uncontaminated,
        " ".join(BENCHMARK_ITEM.split()[:12]): uncontaminated,
        " ".join(reversed(BENCHMARK_ITEM.split())): uncontaminated,
        "yes or no": uncontaminated,
    }
    docs = [
        (doc_id, f"{generate_text(doc_id, 30)} {text} {generate_text(-doc_id, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    edge_case_docs = make_edge_case_documents()
    contaminated_docs = [
        (None, BENCHMARK_ITEM),
        (99, BENCHMARK_ITEM),
        (99, BENCHMARK_ITEM),
    ]
    rows = flag_contamination(
        documents(spark, docs + edge_case_docs + contaminated_docs),
        benchmark(spark, BENCHMARK_ITEMS),
    ).collect()

    expected = [
        *enumerate(cases.values()),
        *((doc_id, uncontaminated) for doc_id, _ in edge_case_docs),
        *((doc_id, cases[BENCHMARK_ITEM]) for doc_id, _ in contaminated_docs),
    ]
    actual = [
        (row.doc_id, (row.contaminated, row.n_items, row.item_id, row.reparameterised))
        for row in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert {row.coverage for row in rows if row.doc_id in (0, 5)} == {1.0}


def test_contamination_in_shared_documents_matches_substring_search(spark):
    def read_normalised(table_name, id_col):
        rows = read_shared_rows(table_name, id_col, "text", scale="sf0.01")
        return [
            (row_id, re.sub(r"\W+", " ", f" {text.casefold()} "))
            for row_id, text in rows
        ]

    items = read_normalised("benchmark", "item_id")
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in read_normalised("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    )
    tables = (
        read_table(spark, get_shared_data_dir("sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    assert (
        expected
        and values(find_contamination(*tables), "doc_id", "item_id") == expected
    )


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "other"),
            (2, None),
            (2, None),
            (None, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM[:60]),
            (4, BENCHMARK_ITEM[60:90]),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS[:3]))
    assert clean_df.dtypes == docs_df.dtypes and values(clean_df, "doc_id") == [
        1,
        2,
        2,
        3,
        4,
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert values(
        flag_contamination(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ),
        "contaminated",
    ) == [False]
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:1])
        ).collect()
        == []
    )
